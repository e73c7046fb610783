"""The trie of conversation prefixes, with what sharing each prefix saves.

Turns get the key of the sequence that ends with them; equal keys are one node.
An Euler tour visits the nodes: each has an arc on entering and one on leaving,
and every arc knows the next.  Sums along the tour then give each subtree's leaves
and savings as the difference between the two arcs of its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from landlens.llm.files import stored
from landlens.llm.mixing import n_words
from landlens.llm.tours import END, sums_before
from landlens.session import ship_package

#: A prefix's key is the last turn's hash plus the shorter prefix's key times an odd number, modulo 2**64;
#: two such keys make 128 bits.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

#: Conversation ids that are joined to one text before hashing.
IDS_IN_A_CHUNK = 10_000

_WRAP = (1 << 64) - 1


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with consecutive numbers ``nth`` from 0 in the order of the columns given, without a single-task sort."""
    nth = F.monotonically_increasing_id()
    placed = stored(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.shiftright(nth, 33).alias("_part"), nth.bitwiseAND((1 << 33) - 1).alias("_row")),
        "numbered",
    )
    # One row a partition.
    starts, start = [], 0
    for part, n in sorted(map(tuple, placed.groupBy("_part").count().collect())):
        starts.append((part, start))
        start += n
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _start long")
    return placed.join(F.broadcast(starts), "_part").withColumn("nth", F.col("_start") + F.col("_row")).drop("_part", "_row", "_start")


def _scan(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
    """Depths and keys of sorted turns, as far as this partition knows its first conversation."""
    conversation, depth, keys, first = None, 0, (0, 0), True
    for batch in batches:
        ids = batch.column(0).to_numpy()
        at = np.arange(len(ids))
        starts = np.flatnonzero(np.append(ids[:1] != conversation, ids[1:] != ids[:-1]))
        # Where each turn's conversation starts; -1 for the one that the last batch left open.
        start = np.append(-1, starts)[np.searchsorted(starts, at, side="right")]
        open_ = start < 0
        since = at - np.maximum(start, 0) + 1
        depths = since + np.where(open_, depth, 0)
        columns = []
        for nth, factor in enumerate(FACTORS):
            hashes = batch.column(1 + nth).to_numpy().view(np.uint64)
            power = np.full(len(ids) + 1, factor, np.uint64)
            inverse = np.full(len(ids), pow(factor, -1, 1 << 64), np.uint64)
            power[0] = 1
            power, inverse = np.cumprod(power), np.cumprod(inverse)
            total = np.append(np.uint64(0), np.cumsum(hashes * inverse))
            key = power[1:] * (total[1:] - total[np.maximum(start, 0)])
            columns.append(key + np.where(open_, np.uint64(keys[nth]) * power[since], np.uint64(0)))
        in_first = np.full(len(ids), first) & open_ if conversation is not None else start == 0
        conversation, depth, keys, first = ids[-1], int(depths[-1]), tuple(int(c[-1]) for c in columns), bool(in_first[-1])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(ids), part)),
                batch.column(0),
                pa.array(depths),
                *(pa.array(c.view(np.int64)) for c in columns),
                pa.array(in_first),
                *batch.columns[1:],
            ],
            names=["part", "conv_id", "depth", "a", "b", "first", "hash_a", "hash_b", "words"],
        )


def prefix_keys(turns: DataFrame) -> DataFrame:
    """Each turn's ``depth``, the keys ``a``, ``b`` of the prefix it ends, and ``parent_a``, ``parent_b`` of the one before.

    ``turns`` has ``conv_id``, ``turn``, the hashes ``hash_a``, ``hash_b`` and ``words``.  A long
    conversation may span many partitions: each gives keys as if it started
    there, and gets the end of the one before it afterwards.
    """
    from pyspark import TaskContext

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _scan((b for b in batches if b.num_rows), TaskContext.get().partitionId())

    schema = "part long, conv_id long, depth long, a long, b long, first boolean, hash_a long, hash_b long, words long"
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("hash_a"), F.col("hash_b"), F.col("copy")]
    placed = stored(
        # Copies of a turn are alike, so it doesn't matter which comes first; numbers let them part.
        turns.withColumn("copy", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", "hash_a", "hash_b", "words")
        .mapInArrow(scan, schema),
        "turn-keys",
    )
    last = F.max(F.struct("conv_id", "depth", "a", "b", "first")).alias("last")
    carried: dict[int, tuple[int, int, int, int]] = {}
    end = None
    for part, row in sorted(map(tuple, placed.groupBy("part").agg(last).collect())):  # one row a partition
        if end:
            carried[part] = end
        end = _continued(row, end)

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, ids, depth, a, b, first, *hashes = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:8])
            keys, depth = [a.view(np.uint64).copy(), b.view(np.uint64).copy()], depth.copy()
            for nth in np.unique(part[first]):
                if nth in carried:
                    conversation, turns_before, *before = carried[nth]
                    rows = np.flatnonzero(first & (part == nth) & (ids == conversation))
                    for key, factor, carry in zip(keys, FACTORS, before):
                        key[rows] += np.uint64(carry) * _powers(factor, depth[rows])
                    depth[rows] += turns_before
            parents = [
                (key - hash_.view(np.uint64)) * np.uint64(pow(factor, -1, 1 << 64))
                for key, hash_, factor in zip(keys, hashes, FACTORS)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(depth), *(pa.array(k.view(np.int64)) for k in keys + parents), batch.column(8)],
                names=["conv_id", "depth", "a", "b", "parent_a", "parent_b", "words"],
            )

    return placed.mapInArrow(complete, "conv_id long, depth long, a long, b long, parent_a long, parent_b long, words long")


def _continued(row: Row, before: tuple[int, int, int, int] | None) -> tuple[int, int, int, int]:
    """The last conversation of a partition with its turns so far and its keys."""
    if not row.first or not before or before[0] != row.conv_id:
        return row.conv_id, row.depth, row.a & _WRAP, row.b & _WRAP
    keys = ((k + c * pow(f, row.depth, 1 << 64)) & _WRAP for k, c, f in zip((row.a, row.b), before[2:], FACTORS))
    return row.conv_id, row.depth + before[1], *keys


def _powers(factor: int, exponents: np.ndarray) -> np.ndarray:
    """``factor`` to each of the exponents, modulo 2**64."""
    result, square, left = np.ones(len(exponents), np.uint64), factor, exponents.copy()
    while left.any():
        result[left % 2 == 1] *= np.uint64(square)
        square, left = square * square & _WRAP, left // 2
    return result


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """The trie of all conversations' first turns, one row a node.

    A node stands for a distinct sequence of first turns (role and text); its
    members are the conversations that start with it.  The root has no turns.
    Gives ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` over the subtree
    (words of a node's last text, for each member but one), ``ends_sha256`` (a digest
    of the ascending ids of the conversations that end there, joined by commas),
    and the node's positions on the tour, ``enter`` and ``leave``.

    Turns come in the order of ``turn_column``, null first; equal ones in a fixed order
    by content.  Repeated rows are turns of their own.  Null roles and texts are
    empty.  Rows without a conversation id are left out.  ``conversations`` may list
    further ids, whose conversations have no turns.  Without any conversation
    there are no rows.  Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column)]
    rows = turns.select(
        F.col(id_column).cast("long").alias("conv_id"),
        F.col(turn_column).alias("turn"),
        F.xxhash64(*content).alias("hash_a"),
        F.xxhash64(F.lit("second"), *content).alias("hash_b"),
        n_words(F.col(text_column)).alias("words"),
    )
    keyed = stored(prefix_keys(rows.filter("conv_id is not null")), "prefixes")

    none = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b")]
    listed = keyed.select("conv_id", "depth", "a", "b")
    if conversations is not None:
        ids = conversations.select(F.col(id_column).cast("long").alias("conv_id")).filter("conv_id is not null")
        listed = listed.unionByName(ids.select("conv_id", *none))
    ends = stored(listed.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.*"), "ends")

    node = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    root = ends.agg(*node).filter("n_convs > 0")
    same = [F.max(c).alias(c) for c in ("parent_a", "parent_b", "words")]
    nodes = keyed.groupBy("depth", "a", "b").agg(*node, *same).unionByName(root.select("*", *none), allowMissingColumns=True)
    nodes = stored(numbered(nodes, "conv_id", "depth").withColumnRenamed("nth", "node"), "nodes")

    # The root is node 0: no id is smaller than its own, and no depth.
    parent = nodes.filter("depth > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    smallest = root.select("conv_id").first()
    top = nodes.filter("depth = 1").select(
        "node", F.lit(0).cast("long").alias("parent"), F.lit(smallest and smallest.conv_id).cast("long").alias("parent_conv_id")
    )
    deeper = nodes.filter("depth > 1").join(parent, ["depth", "parent_a", "parent_b"])
    children = stored(top.unionByName(deeper.select("node", "parent", "parent_conv_id")), "children")

    sums = sums_before(_tour(nodes, children), ["position", "leaves", "saved"])
    leaving = F.col("id") % 2 == 1
    inside = lambda v: F.sum(F.when(leaving, F.col(v)).otherwise(-F.col(v)))
    subtrees = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(
        inside("leaves").alias("n_leaves"),
        inside("saved").alias("saved_tokens"),
        F.min("position").alias("enter"),
        F.max("position").alias("leave"),
    )
    n_children = children.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    return (
        nodes.join(subtrees, "node")
        .join(children.select("node", "parent_conv_id"), "node", "left")
        .join(n_children, "node", "left")
        .join(_digests(ends), ["depth", "a", "b"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "enter", "leave",
        )
    )


def _tour(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """The Euler tour: node n has arc 2n on entering and 2n + 1 on leaving; siblings follow each other by number."""
    order = numbered(children.select("parent", "node"), "parent", "node")
    following = order.select((F.col("nth") - 1).alias("nth"), F.col("parent").alias("other"), F.col("node").alias("sibling"))
    leaving = order.join(following, "nth", "left").select(
        (2 * F.col("node") + 1).alias("id"),
        F.when(F.col("other") == F.col("parent"), 2 * F.col("sibling")).otherwise(2 * F.col("parent") + 1).alias("next"),
    )
    root = nodes.filter("node = 0").select(F.lit(1).cast("long").alias("id"), F.lit(END).cast("long").alias("next"))
    first = children.groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("child"))
    entering = nodes.join(first, "node", "left").select(
        (2 * F.col("node")).alias("id"),
        F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("next"),
        F.col("child").isNull().cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))).alias("saved"),
    )
    arcs = entering.unionByName(leaving.unionByName(root), allowMissingColumns=True)
    return arcs.withColumn("position", F.lit(1).cast("long"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node, joined by commas.

    Ids are joined in chunks first, so a node where very many end is a short
    list of texts, which one hash reads as they stream by.
    """
    chunk = (F.col("conv_id") - F.pmod("conv_id", F.lit(IDS_IN_A_CHUNK))).alias("chunk")
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    chunks = ends.groupBy("depth", "a", "b", chunk).agg(joined)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hash_ = None, None
        done: list[tuple] = []
        for batch in batches:
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    hash_.update(b",")
                else:
                    if node:
                        done.append((*node, hash_.hexdigest()))
                    node, hash_ = key, hashlib.sha256()
                hash_.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
                done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, hash_.hexdigest())], names=names)

    names = ["depth", "a", "b", "ends_sha256"]
    ordered = chunks.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "chunk")
    return ordered.select("depth", "a", "b", "ids").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")
