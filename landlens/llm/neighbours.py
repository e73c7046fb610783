"""Approximate nearest neighbours by inner product, on robust-pruned directed graphs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.llm.shards import Arrays, best_of_each, build_index, finite, matrix, search_index
from landlens.sources.tables import load

#: Edges that pruning leaves to a node, and the most it may gather before it is pruned again.
DEGREE, SLOTS = 32, 56

#: An edge goes if a kept neighbour is this much closer to its end than the node is (squared distances).
RELAXED = 1.2**2

#: Candidates kept by greedy searches while building, and by the beam search of queries.
BUILD_WIDTH, QUERY_WIDTH = 64, 128

#: Nodes that searches open at once, and those they start from.
OPENED, STARTS = 4, 32

_BATCH = 512
_FAR = np.float32(np.inf)


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors as points of length 1: scaled by the longest, with one more component for what is missing.

    The nearest of them to a query (scaled to length 1, with 0 there) then has
    the largest inner product.
    """
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max()
    vectors /= np.linalg.norm(vectors, axis=1).max()
    rest = 1 - np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))]).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the ``width`` best nodes met on the way to each query.

    All queries advance together: each opens its nearest unopened nodes and
    keeps the best of what it has and their neighbours, until all are open.
    Missing entries have the id -1 and an infinite distance.
    """
    n_queries = len(queries)
    squares = np.einsum("ij,ij->i", points, points)

    def distance(ids: np.ndarray, own: np.ndarray) -> np.ndarray:
        near = squares[ids] - 2 * np.matmul(points[ids], own[:, :, None])[:, :, 0]
        return np.where(ids >= 0, near + np.einsum("ij,ij->i", own, own)[:, None], _FAR)

    ids = np.full((n_queries, width), -1, np.int32)
    first = starts[:width]
    ids[:, : len(first)] = first
    far = distance(ids, queries)
    closed = ids < 0
    active = np.arange(n_queries)
    while len(active):
        mine, dist, done = ids[active], far[active], closed[active]
        nearest = np.argsort(np.where(done, _FAR, dist), axis=1)[:, :OPENED]
        open_now = np.where(np.take_along_axis(done, nearest, 1), -1, np.take_along_axis(mine, nearest, 1))
        np.put_along_axis(done, nearest, True, 1)
        new = np.where(open_now[:, :, None] >= 0, edges[open_now], -1).reshape(len(active), -1)
        mine = np.concatenate([mine, new], axis=1)
        dist = np.concatenate([dist, distance(new, queries[active])], axis=1)
        done = np.concatenate([done, new < 0], axis=1)
        # Of equal ids the one met before comes first, so its state is kept.
        by_id = np.argsort(mine, axis=1, kind="stable")
        sorted_ids = np.take_along_axis(mine, by_id, 1)
        again = np.zeros_like(done)
        np.put_along_axis(again, by_id[:, 1:], sorted_ids[:, 1:] == sorted_ids[:, :-1], 1)
        dist[again] = _FAR
        done |= again
        mine[again] = -1
        best = np.argpartition(dist, width - 1, axis=1)[:, :width]
        ids[active], far[active], closed[active] = (np.take_along_axis(x, best, 1) for x in (mine, dist, done))
        active = active[~closed[active].all(axis=1)]
    return ids, far


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours for each node, filled up with -1.

    Takes the nearest candidate, drops those that are much closer to it than to
    the node, and goes on with the rest.
    """
    order = np.argsort(far, axis=1, kind="stable")
    candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
    own = points[candidates]
    squares = np.einsum("ijk,ijk->ij", own, own)
    between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(own, own.transpose(0, 2, 1))
    alive = (candidates >= 0) & (candidates != nodes[:, None]) & np.isfinite(far)
    kept = np.full((len(nodes), DEGREE), -1, np.int32)
    rows = np.arange(len(nodes))
    for slot in range(DEGREE):
        pick = alive.argmax(axis=1)
        there = alive[rows, pick]
        if not there.any():
            break
        kept[there, slot] = candidates[rows, pick][there]
        alive &= RELAXED * between[rows, pick] > far
        alive[rows, pick] = False
    return kept


def build_graph(points: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of every point, filled up with -1, and the points at which searches start."""
    n = len(points)
    order = np.random.default_rng(seed).permutation(n).astype(np.int32)
    centre = points.mean(axis=0)
    middle = np.int32(((points - centre) ** 2).sum(axis=1).argmin())
    starts = np.unique(np.append(order[: STARTS - 1], middle)).astype(np.int32)
    edges = np.full((n, SLOTS), -1, np.int32)
    at, size = 0, STARTS
    while at < n:
        nodes = order[at : at + size]
        # The first points see each other; later ones search the graph so far.
        found, far = beam_search(points, edges, starts, points[nodes], BUILD_WIDTH)
        kept = robust_prune(points, nodes, found, far)
        edges[nodes, :DEGREE] = kept
        edges[nodes, DEGREE:] = -1
        source, slot = np.nonzero(kept >= 0)
        _add_edges(points, edges, kept[source, slot], nodes[source])
        at, size = at + size, min(_BATCH, at + size)
    return edges, starts


def _add_edges(points: np.ndarray, edges: np.ndarray, tails: np.ndarray, heads: np.ndarray) -> None:
    """Add edges from ``tails`` to ``heads``; nodes whose slots are full are pruned."""
    order = np.argsort(tails, kind="stable")
    tails, heads = tails[order], heads[order]
    rank = np.arange(len(tails)) - np.searchsorted(tails, tails, side="left")
    for turn in range(0, int(rank.max(initial=-1)) + 1, SLOTS - DEGREE):
        now = (rank >= turn) & (rank < turn + SLOTS - DEGREE)
        nodes, row = np.unique(tails[now], return_inverse=True)
        wide = np.full((len(nodes), 2 * SLOTS - DEGREE), -1, np.int32)
        wide[:, :SLOTS] = edges[nodes]
        wide[row, SLOTS + rank[now] - turn] = heads[now]
        # Edges to the left; a head that is there already counts once.
        wide = -np.sort(-wide, axis=1)
        wide[:, 1:][wide[:, 1:] == wide[:, :-1]] = -1
        wide = -np.sort(-wide, axis=1)
        full = (wide >= 0).sum(axis=1) > SLOTS
        edges[nodes[~full]] = wide[~full, :SLOTS]
        for some in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // _BATCH) or 1):
            if len(some):
                far = ((points[wide[some]] - points[nodes[some], None]) ** 2).sum(axis=2)
                edges[nodes[some]] = -1
                edges[nodes[some], :DEGREE] = robust_prune(points, nodes[some], wide[some], np.where(wide[some] >= 0, far, _FAR))


def _build(rows: pa.Table) -> Arrays:
    vectors = matrix(rows.column("vector"))
    edges, starts = build_graph(lifted(vectors))
    ids = rows.column("ids").combine_chunks()
    return {
        "vectors": vectors, "points": lifted(vectors), "edges": edges, "starts": starts,
        "ids": ids.flatten().to_numpy(), "bounds": ids.offsets.to_numpy() - ids.offsets[0].as_py(),
    }


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query the ``k`` rows found nearest by inner product, without the query's own.

    Every row is indexed; each shard has a graph of its own, which every query
    searches.  Scores are inner products of the stored vectors in double
    precision.  Rows with equal vectors are one node of the graph, which answers
    with its smallest ids, so a vector that many rows share stays one point.

    Vectors that are null, empty, zero, or hold nulls or non-finite numbers take
    no part.  Vectors must have one length.  An empty table gives no rows; other
    columns are ignored.
    """
    vector = F.col(vector_column)
    used = finite(vector) & F.exists(vector, lambda x: x != 0)
    own = lambda rows: rows.filter(used).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).filter("id is not null")
    # The k + 1 smallest ids of a vector are all that an answer can hold.
    smallest = Window.partitionBy("vector").orderBy("id")
    nodes = (
        own(vectors).distinct().withColumn("nth", F.row_number().over(smallest)).filter(F.col("nth") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("id", F.col("ids")[0])
    )

    def search(index: Arrays, query_ids: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = asked / np.abs(asked).max(axis=1, keepdims=True).astype(np.float64)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        points = np.column_stack([points, np.zeros(len(asked))]).astype(np.float32)
        query, ids, scores = [], [], []
        for at in range(0, len(asked), _BATCH):
            found, _ = beam_search(index["points"], index["edges"], index["starts"], points[at : at + _BATCH], QUERY_WIDTH)
            row, slot = np.nonzero(found >= 0)
            node = found[row, slot]
            score = np.einsum("ij,ij->i", asked[at + row].astype(np.float64), index["vectors"][node].astype(np.float64))
            best = best_of_each(row, node, score, k + 1)
            row, node, score = row[best], node[best], score[best]
            counts = np.diff(index["bounds"])[node]
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            id_ = index["ids"][np.repeat(index["bounds"][node], counts) + nth]
            row, score = np.repeat(row, counts) + at, np.repeat(score, counts)
            other = id_ != query_ids[row]
            row, id_, score = row[other], id_[other], score[other]
            best = best_of_each(row, id_, score, k)
            query.append(query_ids[row[best]])
            ids.append(id_[best])
            scores.append(score[best])
        return np.concatenate(query), np.concatenate(ids), np.concatenate(scores)

    return search_index(build_index(nodes, _build, "graph"), own(queries), search, k, "double")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = load(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
