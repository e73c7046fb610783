"""Hard-negative mining: rows of another label that come close to an anchor's positives, but not too close.

Rows lie in buckets of similar length, each with a sorted list of every
coordinate's values over the length.  A lower bound on the score bounds the angle
between anchor and row, hence the values that a row may have in a coordinate.
Rows within those bounds in all focus coordinates get exact scores; buckets too
short for the bound, and all after them, are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landlens.llm.files import stored
from landlens.llm.shards import Arrays, build_index, finite, matrix, searched

#: Rows in a bucket; they have lengths next to each other.
BUCKET_ROWS = 512

#: An anchor's largest coordinates, which narrow the candidates most.
FOCUS = 5


def build_buckets(rows: np.ndarray) -> Arrays:
    """Integer vectors from the longest to the shortest, with each bucket's sorted coordinate lists.

    ``kth`` holds the input positions of the rows.  ``values`` and ``places`` have
    one line a coordinate; within a bucket's part of it, the values ascend and
    ``places`` tells the rows that have them.
    """
    length = np.sqrt(np.einsum("ij,ij->i", rows, rows).astype(np.float64))
    kth = np.argsort(-length, kind="stable")
    rows, length = rows[kth], length[kth]
    shares = (rows / np.maximum(length, 1)[:, None]).T
    values, places = np.empty_like(shares), np.empty(shares.shape, np.int32)
    for start in range(0, len(rows), BUCKET_ROWS):
        part = shares[:, start : start + BUCKET_ROWS]
        order = np.argsort(part, axis=1, kind="stable")
        values[:, start : start + BUCKET_ROWS] = np.take_along_axis(part, order, axis=1)
        places[:, start : start + BUCKET_ROWS] = order + start
    return {"rows": rows, "length": length, "kth": kth, "values": values, "places": places}


def candidates(index: Arrays, start: int, query: np.ndarray, length: float, least: float) -> np.ndarray:
    """Rows of the bucket at ``start`` that may score ``least`` or more with a query of that length."""
    stop = min(start + BUCKET_ROWS, len(index["rows"]))
    bound = length * index["length"][start]
    if least <= 0 or not bound:
        return np.arange(start, stop)
    # The slack covers rounding; exact scores decide later.
    widest = np.arccos(np.clip(least / bound - 1e-9, -1, 1)) + 1e-6
    focus = np.argsort(-np.abs(query), kind="stable")[:FOCUS]
    angle = np.arccos(np.clip(query[focus] / length, -1, 1))
    low, high = np.cos(np.minimum(angle + widest, np.pi)), np.cos(np.maximum(angle - widest, 0))
    within = np.zeros(stop - start, np.int8)
    for coordinate, least_share, largest_share in zip(focus, low - 1e-9, high + 1e-9):
        values = index["values"][coordinate, start:stop]
        first, last = np.searchsorted(values, least_share), np.searchsorted(values, largest_share, side="right")
        within[index["places"][coordinate, start + first : start + last] - start] += 1
    return start + np.flatnonzero(within == len(focus))


def best_between(
    index: Arrays, query: np.ndarray, allowed: np.ndarray, lowest: np.ndarray, highest: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each score range the ``k`` best allowed rows in it: their places in the index and exact scores.

    Ties go to the smaller id.  A range's lower bound rises to its k-th best score so far.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(lowest)
    least = np.where(lowest <= highest, lowest, np.inf).astype(np.float64)
    length = float(np.sqrt(float(query @ query)))
    for start in range(0, len(index["rows"]), BUCKET_ROWS):
        if not len(least) or least.min() > length * index["length"][start] * (1 + 1e-9):
            break
        some = candidates(index, start, query, length, least.min())
        some = some[allowed[some]]
        scores = index["rows"][some] @ query
        for nth in np.flatnonzero(np.isfinite(least) | (least < 0)):
            fits = (scores >= max(least[nth], lowest[nth])) & (scores <= highest[nth])
            if not fits.any():
                continue
            place, score = (np.concatenate(x) for x in zip(found[nth], (some[fits], scores[fits])))
            best = np.lexsort((index["ids"][place], -score))[:k]
            found[nth] = place[best], score[best]
            if len(best) == k:
                least[nth] = score[best[-1]]
    return found


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a share of the positive's score.

    ``anchors`` is a condition on ``vectors``.  Each component x counts as
    floor(``scale`` * x), and a score is the integer inner product with the anchor;
    higher scores come first, ties to the smaller id.  An anchor's positives are
    its best ``n_positives`` other rows of the same label.  A negative's score lies
    between the two ``percent`` of the positive's, bounds included.  Gives
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    The result is exact.  Rows with a null id, label or vector, an empty vector, or
    null or non-finite components take no part.  Of rows with one id, that with
    the smallest label, then vector, counts.  Anchors without positives or
    negatives give no rows, nor does an empty table; other columns are ignored.
    Vectors must have one length, and scores must fit 64 bits.
    """
    vector = F.col(vector_column)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = (
        vectors.filter(finite(vector))
        .select(
            F.col(id_column).cast("long").alias("id"),
            F.struct(F.col(label_column).cast("string").alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"),
        )
        .filter("id is not null and row.label is not null")
    )
    rows = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "labelled-vectors")

    def build(some: pa.Table) -> Arrays:
        index = build_buckets(matrix(some.column("vector")))
        return index | {
            "ids": some.column("id").to_numpy()[index["kth"]],
            "labels": np.array(some.column("label").to_pylist(), np.str_)[index["kth"]],
        }

    def positives(index: Arrays, asked: pa.StructArray) -> list[np.ndarray]:
        every = np.array([-np.inf]), np.array([np.inf])
        parts = []
        for id_, label, query in zip(asked.field("id").to_numpy(), asked.field("label").to_pylist(), matrix(asked.field("vector"))):
            allowed = (index["labels"] == label) & (index["ids"] != id_)
            ((place, score),) = best_between(index, query, allowed, *every, n_positives)
            parts.append((np.full(len(place), id_), index["ids"][place], score))
        return [np.concatenate(x) for x in zip(*parts)]

    def negatives(index: Arrays, asked: pa.StructArray) -> list[np.ndarray]:
        parts = []
        for row, query in zip(asked.to_pylist(), matrix(asked.field("vector"))):
            score = np.array([p["score"] for p in row["positives"]], np.int64)
            ranges = -(-percent[0] * score // 100), percent[1] * score // 100
            found = best_between(index, query, index["labels"] != row["label"], *ranges, n_negatives)
            for positive, (place, close) in zip(row["positives"], found):
                n = len(place)
                parts.append((np.full(n, row["id"]), np.full(n, positive["vec_id"]), index["ids"][place], np.full(n, positive["score"]), close))
        return [np.concatenate(x) for x in zip(*parts)]

    def first(found: DataFrame, by: list[str], score: str, id_: str, k: int) -> DataFrame:
        best = Window.partitionBy(*by).orderBy(F.desc(score), id_)
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    index = build_index(rows.select("id", "label", "vector"), build, "length-buckets")
    asked = rows.filter("anchor").select("id", "label", "vector")
    near = searched(index, asked, positives, "id long, vec_id long, score long")
    chosen = first(near, ["id"], "score", "vec_id", n_positives).groupBy("id").agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives")
    )
    returns = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = searched(index, asked.join(chosen, "id"), negatives, returns)
    return first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
