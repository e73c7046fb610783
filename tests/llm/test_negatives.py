"""Hard negatives against a search of all pairs, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from landlens.llm import negatives


def expected(rows: dict[int, tuple[int, list[float]]], anchors, percent=(50, 95)) -> set[tuple]:
    ids = np.array(sorted(rows))
    labels = np.array([rows[i][0] for i in ids])
    whole = np.floor(256 * np.array([rows[i][1] for i in ids])).astype(np.int64)
    found = set()
    for a in np.flatnonzero(np.isin(ids, list(anchors))):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            close = [i for i in order if labels[i] != labels[a] and percent[0] * score[p] <= 100 * score[i] <= percent[1] * score[p]]
            found |= {(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(close[:3], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = {}
    for i in range(1500):
        vector = centres[i % 6] + rng.normal(size=8) * rng.choice([0.2, 1.0])
        rows[i] = (int(rng.integers(4)), (vector * rng.choice([0.01, 1, 3])).astype(np.float32).tolist())
    rows |= {i: (1, rows[7][1]) for i in range(1500, 1520)}  # ties
    rows |= {1520: (2, [0.0] * 8), 1521: (9, rows[3][1])}  # no direction; no positives
    return rows


def test_equals_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr("landlens.llm.shards.SHARD_ROWS", 400)
    odd = [(None, 1, [1.0] * 8), (2000, None, [1.0] * 8), (2001, 1, None), (2002, 1, []), (2003, 1, [None] * 8), (2004, 1, [float("nan")] * 8)]
    table = [(i, label, vector) for i, (label, vector) in rows.items()] + odd
    vectors = spark.createDataFrame(table + table[:50], "vec_id long, label int, embedding array<float>")
    vectors = vectors.withColumns({"id": F.lit("extra"), "score": F.lit(1), "anchor": F.lit(None)})
    found = negatives.mine_hard_negatives(vectors, F.col("vec_id") % 37 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows, range(0, 2000, 37))


def test_candidates_leave_rows_out_but_no_match(rows):
    whole = np.floor(256 * np.array([v for _, v in rows.values()])).astype(np.int64)
    index = negatives.build_buckets(whole)
    query = whole[11]
    scores = index["rows"] @ query
    least = float(np.partition(scores, -20)[-20])
    some = [negatives.candidates(index, at, query, float(np.sqrt(query @ query)), least) for at in range(0, len(whole), negatives.BUCKET_ROWS)]
    some = np.concatenate(some)
    assert set(np.flatnonzero(scores >= least)) <= set(some)
    assert len(some) < len(whole) / 2


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.mine_hard_negatives(vectors, F.lit(True)).count() == 0
