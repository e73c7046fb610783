"""Search of listings by relevance, against a plain count over rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landlens.operators.search import add_to_index, search
from landlens.session import fresh_dir

SEARCHES = ["Nhà mặt phố", "nhà, nhà gần chợ 4", "không đâu có", "..."]


def words(text):
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text or "").lower())


def ranked(texts, asked, most):
    """BM25 by a plain loop; ``texts`` maps ids to texts."""
    counts = {i: Counter(words(t)) for i, t in texts.items()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    rows = []
    for text in asked:
        scores = Counter()
        for word in set(words(text)):
            having = [i for i, c in counts.items() if c[word]]
            for i in having:
                f = counts[i][word]
                rarity = math.log(1 + (len(counts) - len(having) + 0.5) / (len(having) + 0.5))
                scores[i] += rarity * 2.2 * f / (f + 0.3 + 0.9 * counts[i].total() / mean)
        best = sorted((-round(s, 6), i) for i, s in scores.items())[:most]
        rows += [(text, n, i, pytest.approx(-s, abs=2e-6)) for n, (s, i) in enumerate(best, 1)]
    return rows


def test_batches_in_any_order_find_what_a_plain_loop_finds(spark, sf001):
    draw = random.Random(4)
    vocabulary = ["nhà", "NHÀ", unicodedata.normalize("NFD", "phố"), "phố", "mặt", "chợ", "gần", "4", "4.5m", "đất", "_", "bán-gấp"]
    say = lambda: " ".join(draw.choices(vocabulary, k=draw.randrange(12))) or None
    day = lambda n: dt.datetime(2025, 1, 1 + n)
    rows = [(f"{draw.randrange(60)}{draw.choice(['', '.0'])}", say(), say(), day(draw.randrange(4)), draw.choice([None, 1, 2])) for _ in range(200)]
    rows += [(None, "nhà", "nhà", day(9), 1)]
    like = spark.read.parquet(f"{sf001}/listings_raw.parquet").limit(0)
    given = spark.createDataFrame(rows, "id string, title string, description string, scraped_at timestamp_ntz, batch_no int")
    table = like.unionByName(given.withColumn("batch_no", F.col("batch_no").cast(like.schema["batch_no"].dataType)), allowMissingColumns=True)

    latest = {}
    order = lambda r: (r[3], r[4] or 0, *((t is not None, (t or "").encode()) for t in r[1:3]))
    for row in sorted((r for r in rows if r[0]), key=order):
        latest[row[0].removesuffix(".0")] = f"{row[1] or ''} {row[2] or ''}"
    expected = ranked(latest, SEARCHES, 7)

    path = fresh_dir(spark, "search")
    part = F.pmod(F.xxhash64("title", "description"), F.lit(3))
    for nth in (2, 0, 1, 0):  # one batch comes twice
        add_to_index(spark, path, table.filter(part == nth))
    found = sorted((tuple(r) for r in search(spark, path, SEARCHES, 7).collect()), key=lambda r: (SEARCHES.index(r[0]), r[1]))
    assert found == expected


def test_an_empty_index_finds_nothing(spark, sf001):
    path = fresh_dir(spark, "search")
    assert search(spark, path, SEARCHES).count() == 0
    add_to_index(spark, path, spark.read.parquet(f"{sf001}/listings_raw.parquet").limit(0))
    assert search(spark, path, SEARCHES).count() == 0
