"""Exact top-k search by integer inner product on an impact-ordered index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm.shards import Arrays, best_of_each, build_index, finite, matrix, search_index
from landlens.sources.tables import load

#: Queries whose scores add up side by side.
SIDE_BY_SIDE = 64

#: The share of a shard's rows that may be left for exact scores when the postings are not yet all read.
RESCORED = 0.02


def build_postings(rows: np.ndarray) -> Arrays:
    """Posting segments of integer vectors, highest impact first.

    A segment lists the rows that have one value in one dimension; its impact is
    the value's size.  ``rest`` holds, for every impact, the length of what each
    row still has below it, which bounds the score that is still to come.
    """
    row, dimension = np.nonzero(rows)
    value = rows[row, dimension]
    order = np.lexsort((row, dimension, value, -np.abs(value)))
    row, dimension, value = row[order].astype(np.int32), dimension[order], value[order]
    new = np.flatnonzero(np.diff(value, prepend=0).astype(bool) | np.diff(dimension, prepend=-1).astype(bool))
    return {"rows": rows, "postings": row, "bounds": np.append(new, len(row)), "dimensions": dimension[new], "values": value[new]}


def search_postings(index: Arrays, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, rows and exact scores of all rows that may be among the ``k`` best of a query.

    Segments are read from the highest impact down.  After each impact, a row's
    score lies within the length of the query times that of the row's unread
    part.  Reading stops only once this proves that few rows can still be among
    the ``k`` best, or when no segment is left; those rows get exact scores.
    """
    rows, bounds = index["rows"], index["bounds"]
    total = np.zeros((len(rows), len(queries)), np.int64)
    unread = np.einsum("ij,ij->i", rows, rows)
    lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries).astype(np.float64))
    weights = np.ascontiguousarray(queries.T)
    k = min(k, len(rows))
    impact = np.abs(index["values"])
    # Where the next impact begins: there the unread parts are known for all rows.
    ends = np.append(np.flatnonzero(np.diff(impact)) + 1, len(impact))
    at = 0
    possible = np.ones(total.shape, bool)
    for end in ends:
        for segment in range(at, end):
            hit = index["postings"][bounds[segment] : bounds[segment + 1]]
            total[hit] += weights[index["dimensions"][segment]] * index["values"][segment]
            unread[hit] -= int(impact[segment]) ** 2
        at = end
        slack = np.sqrt(unread.astype(np.float64))
        # A proof is out of reach while the typical bound exceeds the spread of scores.
        if end < len(impact) and slack.mean() * lengths.mean() > total.std():
            continue
        error = np.ceil(slack[:, None] * lengths * (1 + 1e-9)).astype(np.int64)
        least = np.partition(total - error, len(rows) - k, axis=0)[len(rows) - k]
        possible = total + error >= least
        if possible.mean() <= RESCORED:
            break
    row, query = np.nonzero(possible)
    return query, row, np.einsum("ij,ij->i", rows[row], queries[query])


def top_scores(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query the ``k`` highest integer inner products, without the query's own row.

    Each component x counts as floor(``scale`` * x).  The result is exact: ties go
    to the smaller id, also where many rows share a vector.  Vectors that are
    null, empty, or hold nulls or non-finite numbers take no part; zero vectors
    do, with score 0.  Vectors must have one length, and scores must fit 64
    bits.  An empty table gives no rows; other columns are ignored.
    """
    vector = F.col(vector_column)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    own = lambda rows: rows.filter(finite(vector)).select(F.col(id_column).cast("long").alias("id"), whole).filter("id is not null")

    def build(rows: pa.Table) -> Arrays:
        return build_postings(matrix(rows.column("vector"))) | {"ids": rows.column("id").to_numpy()}

    def search(index: Arrays, query_ids: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = []
        for at in range(0, len(asked), SIDE_BY_SIDE):
            # One more than asked for, as the query's own row goes.
            query, row, score = search_postings(index, asked[at : at + SIDE_BY_SIDE], k + 1)
            id_ = index["ids"][row]
            other = id_ != query_ids[at + query]
            query, id_, score = query[other], id_[other], score[other]
            best = best_of_each(query, id_, score, k)
            parts.append((query_ids[at + query[best]], id_[best], score[best]))
        return tuple(np.concatenate(x) for x in zip(*parts))

    return search_index(build_index(own(vectors), build, "postings"), own(queries), search, k, "long")


def top_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings of highest integer inner product with every twentieth one."""
    vectors = load(spark, tables_dir, "embeddings")
    return top_scores(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
