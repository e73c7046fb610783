"""Vector indexes in shards: built where the rows are, stored in the shared folder, searched by blocks of queries."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landlens.llm.files import new_file, stored
from landlens.operators.joins import checked_broadcast
from landlens.session import fresh_dir, ship_package

#: Vectors in a shard and queries in a block, about.
SHARD_ROWS = 10_000
BLOCK_QUERIES = 1_000

Arrays = dict[str, np.ndarray]


def finite(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(whole, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix; its lists have one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def build_index(vectors: DataFrame, build: Callable[[pa.Table], Arrays], name: str) -> DataFrame:
    """Index ``vectors`` (``id`` and further columns) in random shards; gives ``shard`` and ``file``."""
    spark = vectors.sparkSession
    ship_package(spark)
    folder = fresh_dir(spark, name)
    vectors = stored(vectors, f"{name}-vectors")
    shards = max(1, round(vectors.count() / SHARD_ROWS))

    def write(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        shard = rows.column("shard")[0].as_py()
        data = io.BytesIO()
        np.savez(data, **build(rows.drop_columns(["shard"])))
        with new_file(folder, f"{shard:06}.npz") as (stream, file):
            stream.write(data.getbuffer())
        return pa.table({"shard": pa.array([shard], pa.int64()), "file": [file]})

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    written = dealt.repartitionByRange(shards, "shard").groupBy("shard").applyInArrow(write, "shard long, file string")
    return stored(written, f"{name}-shards")


@lru_cache(maxsize=2)
def _read(file: str) -> Arrays:
    files, path = FileSystem.from_uri(file)
    with files.open_input_file(path) as stream:
        return dict(np.load(io.BytesIO(stream.read())))


def searched(index: DataFrame, queries: DataFrame, search: Callable[[Arrays, pa.StructArray], Sequence[np.ndarray]], returns: str) -> DataFrame:
    """What ``search`` finds in each shard for blocks of queries, as rows of the schema ``returns``.

    ``search`` gets a shard's arrays and the rows of a block, with the columns of
    ``queries``, of which one is ``id``.
    """
    queries = stored(queries, "queries")
    blocks = max(1, round(queries.count() / BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    gathered = queries.groupBy(block).agg(F.collect_list(F.struct(*queries.columns)).alias("queries"))
    shards, last = index.agg(F.count("*"), F.max("shard")).first()
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last or 0).cast("long"))).alias("shard")
    tasks = gathered.select("queries", every_shard).join(checked_broadcast(index), "shard").select("queries", "file")
    names = T.StructType.fromDDL(returns).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = search(_read(batch.column(1)[row].as_py()), batch.column(0)[row].values)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=names)

    return tasks.repartition(max(1, blocks * shards)).mapInArrow(run, returns)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    search: Callable[[Arrays, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    k: int,
    score_type: str,
) -> DataFrame:
    """The ``k`` best rows of all shards for each query, given as ``id`` and ``vector``.

    ``search`` gets a shard's arrays, the ids and the vectors of a block of
    queries, and returns query ids, row ids and scores.  Gives ``query_id``,
    ``rank``, ``vec_id`` and ``score``, highest first, ties to smaller ids.
    A repeated query id is asked once, with the smallest of its vectors.
    """
    found = searched(
        index,
        queries.groupBy("id").agg(F.min("vector").alias("vector")),
        lambda arrays, asked: search(arrays, asked.field("id").to_numpy(), matrix(asked.field("vector"))),
        f"query_id long, vec_id long, score {score_type}",
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_of_each(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best candidates of each query number, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    ordered = query[order]
    first = np.searchsorted(ordered, ordered, side="left")
    return order[np.arange(len(order)) - first < k]
