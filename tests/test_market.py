"""Appraisal, price history, trends and the price model, on listings made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from landlens.operators import price_model
from landlens.operators.comparison import appraise
from landlens.operators.current import current_listings
from landlens.operators.history import add_to_history, price_history
from landlens.operators.trends import exact_medians, price_trends
from landlens.schemas import STORED_LISTING
from landlens.session import fresh_dir
from landlens.sources.snapshots import ChangedMeanwhile, Snapshots

DAY = dt.datetime(2025, 3, 1)


def listing(id_, day=0, batch=0, price=None, area=None, latitude=10.0, longitude=106.0):
    items = [("Mức giá", price, None), ("Diện tích", area, None)]
    return (f"u{id_}", "t", id_, latitude, longitude, None, [], items, "d", None, [], DAY + dt.timedelta(days=day), batch)


def listings(spark, rows):
    return spark.createDataFrame(rows, STORED_LISTING)


def test_current_listings_take_the_latest_row(spark):
    rows = [
        listing("1", 0, 9, "1 tỷ", "50 m²"),
        listing("1.0", 1, 1, "2 tỷ", "50 m²"),
        listing("1", 1, 2, None, "60 m²"),
        listing("1", 1, 2, "3 tỷ", "55 m²"),
        listing(None, 5, 5, "9 tỷ", "50 m²"),
        listing("2", 0, 0, None, None, float("nan"), None),
    ]
    found = {r.id: r for r in current_listings(listings(spark, rows), title=F.col("title")).collect()}
    assert set(found) == {"1", "2"}
    assert (found["1"].price, found["1"].area_m2, found["1"].title) == (3e9, 55.0, "t")


def nearest(rows, me, k=5):
    def term(other):
        a, b, c, d = map(math.radians, (me["latitude"], me["longitude"], other["latitude"], other["longitude"]))
        return math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2

    fits = [r for r in rows if r["id"] != me["id"] and r["price"] and me["area_m2"] / 2 <= r["area_m2"] <= 2 * me["area_m2"]]
    return sorted(fits, key=lambda r: (term(r), r["id"]))[:k]


def test_appraisal_equals_a_search_of_all_listings(spark):
    draw = random.Random(4)
    rows = []
    for i in range(700):
        # A town, a hot spot with a third of all listings, the date line and a pole.
        place = [(10 + draw.gauss(0, 0.02), 106 + draw.gauss(0, 0.02)), (10.0, 106.0), (draw.uniform(-1, 1), draw.choice([-179.99, 179.99])), (89.9, draw.uniform(-180, 180))]
        latitude, longitude = place[i % 3] if i % 20 else place[3]
        rows.append({"id": str(i), "price": draw.choice([None, 1e9, 2e9, 3e9]), "area_m2": draw.choice([32.0, 50.0, 64.0, 100.0, 128.0, 900.0]), "latitude": latitude, "longitude": longitude})
    odd = [{"id": f"x{i}", "price": 1e9, "area_m2": a, "latitude": b, "longitude": c} for i, (a, b, c) in enumerate([(None, 1.0, 1.0), (0.0, 1.0, 1.0), (50.0, None, 1.0), (50.0, 0.0, 0.0), (50.0, float("nan"), 1.0)])]
    table = spark.createDataFrame(rows + odd, "id string, price double, area_m2 double, latitude double, longitude double")
    found = {r.id: r for r in appraise(table).collect()}
    assert len(found) == len(rows)
    for me in rows:
        near = nearest(rows, me)
        assert found[me["id"]].comparable_ids == [r["id"] for r in near]
        assert found[me["id"]].estimated_price == pytest.approx(me["area_m2"] * statistics.median(r["price"] / r["area_m2"] for r in near))
    alone = appraise(table.filter("id = '0'")).first()
    assert (alone.comparable_ids, alone.estimated_price) == ([], None)
    assert appraise(table.limit(0)).count() == 0


def test_history_does_not_depend_on_the_order_of_batches(spark):
    rows = [
        listing("1", 0, 0, "1 tỷ"), listing("1", 3, 3, "1 tỷ"), listing("1", 2, 9, "2 tỷ"),  # the last one comes late
        listing("1.0", 4, 4, None), listing("1", 4, 4, "Thỏa thuận"), listing("1", 5, 5, "4 tỷ"), listing("1", 5, 6, "2 tỷ"),
        listing("2", 0, 0, "5 tỷ"), listing(None, 0, 0, "5 tỷ"),
    ]
    expected = [(1, 1e9, 0, 2, None), (2, 2e9, 2, 3, 1.0), (3, 1e9, 3, 4, -0.5), (4, None, 4, 5, None), (5, 2e9, 5, None, None)]
    day = lambda n: None if n is None else DAY + dt.timedelta(days=n)
    for batches in ([rows], [rows[2:5], rows[:3], rows[5:]], [[r] for r in reversed(rows)]):
        path = fresh_dir(spark, "history")
        for batch in batches:
            add_to_history(spark, path, listings(spark, batch))
        add_to_history(spark, path, listings(spark, batches[0]))
        add_to_history(spark, path, listings(spark, []))
        found = price_history(spark, path).orderBy("id", "version").collect()
        assert [tuple(r)[1:] for r in found if r.id == "1"] == [(v, p, day(a), day(b), c) for v, p, a, b, c in expected]
        assert [tuple(r) for r in found if r.id != "1"] == [("2", 1, 5e9, DAY, None, None)]


def test_only_one_of_two_writers_commits(spark):
    path = fresh_dir(spark, "snapshots")
    one, other = Snapshots(spark, path), Snapshots(spark, path)
    folder = one.new_folder()
    spark.range(3).write.parquet(f"{path}/{folder}")
    one.commit({"a": folder})
    with pytest.raises(ChangedMeanwhile):
        other.commit({"b": folder})
    # A manifest that was never finished doesn't count, and is passed over.
    unfinished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/manifests/000000000002")
    unfinished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(unfinished).close()
    assert Snapshots(spark, path).read("id long").count() == 3
    assert set(Snapshots(spark, path).commit({"c": folder}).parts) == {"a", "c"}


def test_medians_are_exact(spark):
    draw = random.Random(8)
    groups = {"many": [draw.lognormvariate(0, 3) for _ in range(3001)], "even": [1.0, 1.0, 4.0, 9.0], "same": [7.0] * 10, "one": [3.0], None: [2.0, 1e300, -5.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("none", None)]
    found = exact_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()
    assert {r.g: (r.n, r.median) for r in found} == {g: (len(v), statistics.median(v)) for g, v in groups.items()}


def test_trends_by_level_and_month(spark):
    rows = [
        ("P", "D", "31/01/2025", 10.0), ("P", "D", "01/02/2025", 20.0), ("P", None, "05/02/2025", 40.0), (None, "D", "06/02/2025", 60.0),
        ("P", "D", "01/04/2025", 5.0), ("P", "D", "30/02/2025", 1.0), ("P", "D", "1/2/2025", 1.0), ("P", "D", None, 1.0), ("P", "D", "01/02/2025", None),
    ]
    table = spark.createDataFrame(rows, "province string, district string, posted_date string, price double").withColumn("area_m2", F.lit(2.0))
    found = {(r.level, r.month.month): (r.province, r.district, r.listings, r.median_price_m2, r.change) for r in price_trends(table).collect()}
    assert found == {
        ("country", 1): (None, None, 1, 5.0, None), ("country", 2): (None, None, 3, 20.0, 3.0), ("country", 4): (None, None, 1, 2.5, None),
        ("province", 1): ("P", None, 1, 5.0, None), ("province", 2): ("P", None, 2, 15.0, 2.0), ("province", 4): ("P", None, 1, 2.5, None),
        ("district", 1): ("P", "D", 1, 5.0, None), ("district", 2): ("P", "D", 1, 10.0, 1.0), ("district", 4): ("P", "D", 1, 2.5, None),
    }


def test_price_model_learns_and_ignores_quotes(spark):
    draw = random.Random(6)
    rows = []
    for i in range(1500):
        area, province = draw.uniform(30, 300), draw.choice(["dear", "cheap"])
        rows.append((area * (9e7 if province == "dear" else 3e7) * draw.lognormvariate(0, 0.1), area, province, i))
    table = spark.createDataFrame(rows, "price double, area_m2 double, province string, nth int")
    unknown = {n: F.lit(None).cast("double") for n in ("width_m", "floors", "facade_count")}
    table = table.withColumns(unknown | {n: F.lit(None).cast("string") for n in ("district", "land_use")})
    model = price_model.train(table.filter("nth < 1000"))
    held_out = table.filter("nth >= 1000").withColumn("area_m2", F.when(F.col("nth") > 1000, F.col("area_m2")))
    found = price_model.predict(model, held_out).collect()
    assert all(r.predicted_price > 0 for r in found)
    assert statistics.median(abs(math.log(r.predicted_price / r.price)) for r in price_model.predict(model, table).collect()) < 0.15
    again = price_model.predict(model, held_out.withColumn("price", F.lit(1.0))).collect()
    assert [r.predicted_price for r in again] == [r.predicted_price for r in found]


