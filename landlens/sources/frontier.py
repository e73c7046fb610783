"""The stored URL frontier: an ordered list of listing URLs to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.schemas import FRONTIER
from landlens.sources.snapshots import Snapshots


def read_url_frontier(frontier: DataFrame) -> DataFrame:
    """(url, ord) rows unchanged: nothing trimmed, merged or dropped."""
    return frontier.select(F.col("url").cast("string"), F.col("ord").cast("bigint"))


def read_url_frontier_path(spark: SparkSession, path: str) -> DataFrame:
    """The list stored at ``path``; empty if there is none."""
    return Snapshots(spark, path).read(FRONTIER)


def write_url_frontier(urls: DataFrame, path: str) -> bool:
    """Replace the stored list at ``path`` with ``urls``.

    An empty list writes nothing and leaves the stored list as it was.
    Returns whether the list was replaced.  Readers see the old list until the
    new one is complete.
    """
    if urls.isEmpty():
        return False
    table = Snapshots(urls.sparkSession, path)
    folder = table.new_folder()
    urls.select("url", "ord").write.parquet(f"{table.path}/{folder}")
    table.commit({"urls": folder})
    return True
