"""Prefix tries and sums along lists against plain loops, on conversations made up here."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from landlens.llm.tours import END, sums_before
from landlens.llm.tries import prefix_trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for id_, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(id_)
    found = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        inner = {other[:-1] for other in members if other}
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        found.add((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in inner for other in below),
            saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def table(spark, conversations):
    rows = [(id_, turn, role, text) for id_, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")


def columns(trie):
    return {tuple(r)[:8] for r in trie.collect()}


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(2)
    made = {}
    for id_ in range(-20, 120):
        like = made.get(draw.randrange(-20, 120), [])
        own = [(draw.choice(["user", "model"]), draw.choice(["a", "b c", "", "d  e f"])) for _ in range(draw.randrange(4))]
        made[id_] = like[: draw.randrange(4)] + own
    # One conversation holds a third of all turns, and spans several partitions.
    made[500] = [("user", str(i % 3)) for i in range(200)]
    made[501] = made[500][:150] + [("user", "other")]
    return made


@pytest.mark.parametrize("task_elements", [500_000, 60])
def test_trie_equals_plain_loops(spark, conversations, monkeypatch, task_elements):
    monkeypatch.setattr("landlens.llm.tours.sums_before.__defaults__", (task_elements,))
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    turns = table(spark, conversations).withColumns({"nth": F.lit("x"), "words": F.lit("y"), "depth": F.lit(1)})
    assert columns(prefix_trie(turns, ids)) == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "", "first"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert columns(prefix_trie(turns)) == expected({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_tour_positions_nest(spark, conversations):
    nodes = prefix_trie(table(spark, conversations)).collect()
    assert sorted(p for n in nodes for p in (n.enter, n.leave)) == list(range(2 * len(nodes)))
    assert all(n.leave - n.enter >= 2 * n.n_children + 1 for n in nodes)


@pytest.mark.parametrize("task_elements", [1000, 50])
def test_sums_along_a_shuffled_list(spark, task_elements):
    order = list(range(0, 1200, 2))
    random.Random(1).shuffle(order)
    rows = [(id_, after, id_ % 7, None) for id_, after in zip(order, [*order[1:], END])]
    links = spark.createDataFrame(rows, "id long, next long, v long, w long")
    found = {r.id: (r.v, r.w) for r in sums_before(links, ["v", "w"], task_elements).collect()}
    assert found == {id_: (sum(i % 7 for i in order[:nth]), 0) for nth, id_ in enumerate(order)}
