"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.llm.files import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``.  Nodes that are the smallest of their
    component have no row.  Each pass hangs the larger neighbours of a node, then
    the smaller ones, under the smallest, until nothing changes; the number of
    passes grows with the logarithm of the longest chain.  A node with very many
    links never meets them in one task, as the smallest neighbour is found by a
    partial aggregate.
    """
    links = stored(_directed(links), "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(_directed(large), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(_directed(small), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node hangs under one other, which itself hangs under none."""
    ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), "b").distinct())
    return ends.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").isEmpty()
