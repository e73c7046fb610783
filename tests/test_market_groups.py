"""Reposts, misplaced listings, street spellings and crawl rounds, on rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata

from pyspark.sql import functions as F

from landlens.operators.crawl import pending_fetches
from landlens.operators.districts import add_to_summaries, find_misplaced
from landlens.operators.reposts import group_reposts, linked_groups
from landlens.operators.streets import standardize_street
from landlens.plans import crawl as plan
from landlens.session import fresh_dir
from landlens.streaming.crawl import stored_listings

#: Degrees of latitude in a metre.
METRE = math.degrees(1 / 6_371_000)


def test_chains_and_stars_are_groups(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(100)]
    star = [(f"s{i:03}", "hub") for i in range(50)]
    random.Random(3).shuffle(chain)
    found = {r.id: r.group_id for r in linked_groups(spark.createDataFrame(chain + star, "a string, b string")).collect()}
    assert found == {f"c{i:03}": "c000" for i in range(101)} | {i: "hub" for i in ["hub", *(a for a, _ in star)]}


def test_reposts(spark):
    at = lambda metres: 10 + metres * METRE
    rows = [
        ("a", 1e9, 100.0, at(0)), ("b", 1.09e9, 101.5, at(150)), ("c", None, 103.0, at(300)),  # a chain
        ("d", 1e9, 100.0, at(1000)), ("e", 1.2e9, 100.0, at(1000)), ("f", 1e9, 103.0, at(1000)), ("g", 1e9, 100.0, at(1201)),  # each too different
        ("h", 1e9, None, at(0)), ("i", 1e9, 100.0, None),
    ]
    rows += [(f"z{i}", 5e9, 50.0, at(9000)) for i in range(300)]  # one offer, posted again and again
    table = spark.createDataFrame([(*r, 106.0) for r in rows], "id string, price double, area_m2 double, latitude double, longitude double")
    found = {r.id: (r.group_id, r.listings) for r in group_reposts(table).collect()}
    assert found == {i: ("a", 3) for i in "abc"} | {i: (i, 1) for i in "defghi"} | {f"z{i}": ("z0", 300) for i in range(300)}
    assert group_reposts(table.limit(0)).count() == 0


def test_misplaced_listings_by_summaries_of_batches(spark):
    draw = random.Random(9)
    rows = [(str(i), "P", "AB"[i % 2], draw.gauss(10 + i % 2, 0.01), draw.gauss(106, 0.01)) for i in range(4000)]
    rows += [("far", "P", "A", 11.0, 106.0), ("wide", "P", "B", 11.0, 107.0), ("only", "P", "C", 1.0, 1.0)]
    table = spark.createDataFrame(rows, "id string, province string, district string, latitude double, longitude double")
    path = fresh_dir(spark, "summaries")
    for nth in range(3):
        add_to_summaries(spark, path, table.filter(F.pmod(F.xxhash64("id"), F.lit(3)) == nth))
    found = find_misplaced(spark, path, table).collect()
    assert len(found) == len(rows)
    assert {"far", "wide"} <= {r.id for r in found if r.misplaced} <= {"far", "wide"} | {r[0] for r in rows if abs(r[4] - 106) > 0.04 or abs(r[3] - 10 - "AB".find(r[2])) > 0.04}
    for district in "AB":
        latitudes = sorted(r[3] for r in rows if r[2] == district)
        low = next(r.lat_q1 for r in found if r.district == district)
        assert abs(latitudes.index(low) / len(latitudes) - 0.25) < 0.01


def test_streets_take_the_common_spelling(spark):
    common, n = "Đường Nguyễn Thị Minh Khai", 20
    said = [f"12, {common}, Quận 3"] * n + [
        "Đường Nguyễn Thị Minh Kai", "ĐƯỜNG NGUYỄN THỊ MINH KHAI", unicodedata.normalize("NFD", common), "Hẻm 5, đường  nguyen thi minh khaii",
        "Đường Lê Lợi", "Đường 12", "Hẻm 3", None,
    ]
    said += ["Đường 13"] * n
    rows = [(str(i), text, "P", "D") for i, text in enumerate(said)] + [("other", "Đường Nguyễn Thị Minh Kai", "P", "E"), ("none", "Phố Huế", "P", None)]
    table = spark.createDataFrame(rows, "id string, short_address string, province string, district string")
    found = {r.id: r.street for r in standardize_street(table).collect()}
    assert [found[str(i)] for i in range(n, n + 8)] == [common] * 4 + ["Đường Lê Lợi", "Đường 12", None, None]
    assert (found["other"], found["none"]) == ("Đường Nguyễn Thị Minh Kai", "Phố Huế")


def test_pending_fetches(spark):
    day = lambda n: dt.datetime(2025, 1, 1 + n)
    frontier = spark.createDataFrame([("done", 1), ("new", 2), ("failed", 3), ("given up", 4)], "url string, ord long")
    pages = [("done", 0, False), ("done", 1, True), ("failed", 0, False), ("failed", 0, False), ("failed", 1, False), ("elsewhere", 0, True)]
    pages += [("given up", n, False) for n in range(3)]
    pages = spark.createDataFrame([(u, day(n), c) for u, n, c in pages], "url string, fetched_at timestamp_ntz, has_container boolean")
    assert {tuple(r) for r in pending_fetches(frontier, pages).collect()} == {("new", 2, 0), ("failed", 3, 2)}


def test_a_later_round_adds_only_what_the_store_lacks(spark):
    page = '<div id="product-detail-web" prid="{}"></div>'
    pages = [(f"u{i}", page.format(i), dt.datetime(2025, 1, 1)) for i in range(1, 6)]
    pages = spark.createDataFrame(pages, "url string, html string, fetched_at timestamp_ntz")
    urls = lambda *nth: spark.createDataFrame([(f"u{i}", i) for i in nth], "url string, ord long")
    seen, store = spark.createDataFrame([("5.0",)], "raw_id string"), fresh_dir(spark, "rounds")
    plan.ingest(urls(1, 2, 5), pages, seen, store, "one", count=None, batch_no=1)
    plan.ingest(urls(2, 3, 4), pages, seen, store, "two", count=None, chunks=3, batch_no=2, stop_after=1)
    for _ in range(2):
        plan.ingest(urls(2, 3, 4), pages, seen, store, "two", count=None, chunks=3, batch_no=2)
    assert sorted(r.id for r in stored_listings(spark, store).collect()) == ["1", "2", "3", "4"]
