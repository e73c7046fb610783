"""Mixing sources to target weights, in exact quotas of disjoint blocks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.llm.files import stored
from landlens.session import ship_package
from landlens.sources.tables import load

#: A block is a random share of a source of about so many words.
BLOCK_WORDS = 500_000

#: Blocks in an output shard, on average.
SHARD_BLOCKS = 16

#: A source gives at most so many times its own size.
MOST_REPEATS = 3


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``, one row a source.

    The sources share the sum of all sizes by weight.  None gets more than
    ``MOST_REPEATS`` times its size; the excess is shared anew by weight until
    none is above.  That ends at the highest share per weight that results when
    the sources which reach their limit first are set aside one after another.
    """
    limit = MOST_REPEATS * F.col("source_size")
    everywhere = Window.partitionBy()
    first = Window.orderBy(limit / F.col("weight"), "weight", "nth").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(first), F.lit(0))
    share = (F.sum("source_size").over(everywhere) - before(limit)) / (F.sum("weight").over(everywhere) - before(F.col("weight")))
    return (
        sources.withColumn("share", share)
        .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("share").over(everywhere)))
        .drop("share")
    )


def shards_of(source: np.ndarray, position: np.ndarray, blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """The output shard of block number ``position`` of each ``source``.

    ``blocks`` holds the number of blocks by source.  A binary tree halves the
    shards; at each node one draw from the multivariate hypergeometric
    distribution decides how many blocks of each source go left.  Every shard
    thus gets its exact number of blocks, and the sources in unbiased shares.
    Nodes have seeds of their own, so any task can walk just the branches that
    its blocks take and finds the same quotas as the others.
    """
    found = np.zeros(len(source), np.int64)
    bound = np.arange(shards + 1) * int(blocks.sum()) // shards
    nodes = [(0, shards, np.asarray(blocks, np.int64), np.arange(len(source)), np.asarray(position, np.int64))]
    while nodes:
        low, high, own, rows, at = nodes.pop()
        if high - low == 1:
            found[rows] = low
        elif len(rows):
            middle = (low + high) // 2
            draw = np.random.default_rng([seed, low, high])
            left = draw.multivariate_hypergeometric(own, int(bound[middle] - bound[low]), method="marginals")
            quota = left[source[rows]]
            goes = at < quota
            nodes.append((low, middle, left, rows[goes], at[goes]))
            nodes.append((middle, high, own - left, rows[~goes], (at - quota)[~goes]))
    return found


def _fill(documents: pd.DataFrame) -> pd.DataFrame:
    """Of one source's documents, the largest that fit into ``room`` words, then the next."""
    documents = documents.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    room, taken = float(documents["room"].iloc[0]), []
    for size in documents["size"]:
        taken.append(size <= room)
        room -= size * taken[-1]
    return documents.loc[taken, ["nth", "doc_id"]]


@dataclass(frozen=True)
class Mix:
    """A plan for mixing documents; apply it with ``occurrences``."""

    seed: int
    #: source, source_size, target, nth and n_blocks, one row a source.
    sources: DataFrame
    #: nth, block, whole (copies of every document), part (one more copy of picked ones) and shards, one per copy.
    blocks: DataFrame
    #: nth and doc_id of documents picked from the blocks that are taken in part.
    picked: DataFrame

    def occurrences(self, documents: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and ``mix_shards``, the output shard of each copy in the mix."""
        placed = _in_blocks(documents, self.sources, self.seed)
        picked = self.picked.select(F.col("nth").alias("_n"), F.col("doc_id").alias("_id"), F.lit(1).alias("_picked"))
        blocks = self.blocks.select(F.col("nth").alias("_m"), F.col("block").alias("_b"), "whole", "part", "shards")
        copies = F.col("whole") + F.when(F.col("part"), F.coalesce("_picked", F.lit(0))).otherwise(0)
        return (
            placed.join(blocks, (F.col("_nth") == F.col("_m")) & (F.col("_block") == F.col("_b")))
            .join(picked, (F.col("_nth") == F.col("_n")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select(*documents.columns, "source_size", "target", F.slice("shards", F.lit(1), copies).alias("mix_shards"))
        )


def _in_blocks(documents: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    sources = sources.withColumnsRenamed({"source": "_source", "nth": "_nth", "n_blocks": "_n_blocks"})
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_n_blocks"))
    return documents.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_block", block)


def plan_mix(sized: DataFrame, seed: int = 7) -> Mix:
    """Plan the mix of documents given as ``doc_id``, ``source`` and ``size``.

    Sources by code point, null last, weigh 1, 2, 3, repeating.  A source whose
    target is n times its size and a rest gives every block n times, then blocks
    in a random order while they fit the rest, and of the next block the
    documents, largest first, that still fit.  Only whole documents are taken.

    Documents of size 0 count for nothing and stay with their block; equal ids of
    a source share a fate; an empty table gives an empty mix.  The choice depends
    on ids and sizes alone, so reruns agree.
    """
    spark = sized.sparkSession
    ship_package(spark)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("nth", F.row_number().over(by_name) - 1)
    sources = stored(
        with_targets(totals.withColumn("weight", F.col("nth") % 3 + 1))
        .withColumn("n_blocks", F.ceil((F.col("source_size") + 1) / BLOCK_WORDS))
        .drop("weight"),
        "mix-sources",
    )
    placed = _in_blocks(sized, sources, seed)
    shuffled = Window.partitionBy("nth").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    blocks = (
        placed.groupBy(F.col("_nth").alias("nth"), F.col("_block").alias("block"), "source_size", "target")
        .agg(F.sum("size").alias("words"))
        .withColumn("whole", whole.cast("int"))
        .withColumn("room", F.col("target") - F.col("whole") * F.col("source_size") - F.sum("words").over(shuffled) + F.col("words"))
        .withColumn("part", (F.col("room") > 0) & (F.col("room") < F.col("words")))
        .withColumn("whole", F.col("whole") + F.when((F.col("words") > 0) & (F.col("room") >= F.col("words")), 1).otherwise(0))
        .select("nth", "block", "whole", "part", "room", (F.col("whole") + F.col("part").cast("int")).alias("copies"))
    )
    blocks = stored(blocks, "mix-blocks")
    partly = blocks.filter("part").select(F.col("nth").alias("_n"), F.col("block").alias("_b"), "room")
    picked = (
        placed.filter("size > 0")
        .join(partly, (F.col("_nth") == F.col("_n")) & (F.col("_block") == F.col("_b")))
        .groupBy(F.col("_nth").alias("nth"), "doc_id")
        .agg(F.sum("size").alias("size"), F.first("room").alias("room"))
        .groupBy("nth")
        .applyInPandas(_fill, f"nth int, doc_id {sized.schema['doc_id'].dataType.simpleString()}")
    )

    # One number for each source, to draw the quotas from.
    counts = {row.nth: row.n for row in blocks.groupBy("nth").agg(F.sum("copies").alias("n")).collect()}
    numbers = np.array([counts[nth] for nth in sorted(counts)], np.int64)
    shards = max(1, round(int(numbers.sum()) / SHARD_BLOCKS))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(shard=shards_of(frame["nth"].to_numpy(), frame["position"].to_numpy(), numbers, shards, seed))

    in_turn = Window.partitionBy("nth").orderBy(F.xxhash64(F.lit(seed), "block", "copy"), "block", "copy")
    dealt = (
        blocks.filter("copies > 0")
        .select("nth", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("position", F.row_number().over(in_turn) - 1)
        .mapInPandas(place, "nth int, block long, copy int, position int, shard long")
        .groupBy("nth", "block")
        .agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).getField("shard").alias("shards"))
    )
    nothing = F.array().cast("array<long>")
    blocks = blocks.join(dealt, ["nth", "block"], "left").select(
        "nth", "block", "whole", "part", F.coalesce("shards", nothing).alias("shards")
    )
    return Mix(seed, sources, stored(blocks, "mix-shards"), stored(picked, "mix-picked"))


def sized_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` of each document, counted once and stored."""
    return stored(documents.select("doc_id", "source", n_words(F.col("text")).alias("size")), "mix-sizes")


def mix(documents: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, in shuffled shards.

    Keeps the columns of ``documents`` and their order, whatever their names.
    Rows of a shard lie together in one partition, in random order.
    """
    rows = documents.select("doc_id", "source", F.struct(*documents.columns).alias("row"))
    mixed = plan_mix(sized_documents(documents), seed).occurrences(rows)
    return (
        mixed.select("doc_id", "row", F.posexplode("mix_shards").alias("copy", "shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "doc_id", "copy"))
        .select("row.*")
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to the weights of their sources; one row a document, with the words taken of it."""
    sized = sized_documents(load(spark, tables_dir, "documents"))
    return plan_mix(sized).occurrences(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("mix_shards")).alias("taken")
    )
