"""Listing attributes and filters against a plain-Python statement of the rules."""

from __future__ import annotations

import pytest

import python_rules as R
from landlens.operators import address, attributes as attr
from landlens.plans import listing_jobs as jobs
from landlens.schemas import STORED_LISTING
from landlens.sources.tables import load

CASES = [
    ("strip_contact_block", "description_clean", lambda r: R.strip_contact(r["description"])),
    ("extract_province", "province_raw", R.province_raw),
    ("extract_district", "district_raw", R.district_raw),
    ("extract_area", "area_m2", R.area),
]


# Made-up listings with the values that a reader would take from them.
AREA_80 = [{"title": "Diện tích", "value": "80 m²", "ext": None}]
READINGS = [
    (dict(main_info=[{"title": "Mức giá", "value": "3,5 tỷ", "ext": None}]), "price", 3.5e9),
    (dict(main_info=[{"title": "Mức giá", "value": "50 triệu/m²", "ext": None}, *AREA_80]), "price", 4e9),
    (dict(main_info=[{"title": "Mức giá", "value": "Thỏa thuận", "ext": None}]), "price", None),
    (dict(other_info=[{"key": "Số tầng", "value": "4 tầng"}]), "floors", 4),
    (dict(description="nhà cấp 4"), "floors", 1),
    (dict(description="sổ đỏ"), "floors", None),
    (dict(other_info=[{"key": "Số mặt tiền", "value": "3"}]), "facades", 3),
    (dict(description="lô góc thoáng"), "facades", 2),
    (dict(description="sổ đỏ"), "facades", 1),
    (dict(other_info=[{"key": "Mặt tiền", "value": "4,5 m"}]), "width", 4.5),
    (dict(description="mặt tiền 5m", other_info=[{"key": "Mặt tiền", "value": None}]), "width", None),
    (dict(description="mặt tiền 5m"), "width", 5.0),
    (dict(description="đất 6x20m"), "width", 6.0),
    (dict(description="diện tích 5x20m"), "length", 20.0),
    (dict(description="sổ đỏ"), "length", None),
    (dict(description="nhà và đất trồng cây"), "land_use", "Đất hỗn hợp"),
    (dict(description="nhà đẹp"), "land_use", "Đất ở"),
    (dict(short_address="Đường A, Phường 5, Quận 3"), "ward", "Phường 5"),
    (dict(short_address="Quận 3"), "ward", None),
]


def test_readings_of_made_up_listings(spark):
    blank = dict.fromkeys(STORED_LISTING.names) | {"title": "Tin ", "description": "", "main_info": [], "other_info": [], "address_parts": []}
    df = spark.createDataFrame([blank | fields | {"id": str(i)} for i, (fields, _, _) in enumerate(READINGS)], STORED_LISTING)
    found = df.select(
        "id", attr.price(df).alias("price"), attr.floors(df).alias("floors"), attr.facade_count(df).alias("facades"),
        attr.width_m(df).alias("width"), attr.length_m(df).alias("length"), attr.house_land_use(df).alias("land_use"),
        address.ward_raw(df).alias("ward"),
    )
    values = {int(r["id"]): r for r in found.collect()}
    assert [(c, values[i][c]) for i, (_, c, _) in enumerate(READINGS)] == [(c, v) for _, c, v in READINGS]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("job,column,rule", CASES, ids=[c[0] for c in CASES])
def test_attribute_matches_rule(spark, request, folder_fixture, job, column, rule):
    folder = request.getfixturevalue(folder_fixture)
    raw = load(spark, folder, "listings_raw").collect()
    got = getattr(jobs, job)(spark, folder).collect()
    assert len(got) == len(raw)
    # Same scan, same order of rows within the one file.
    expected = sorted((str(r["url"]), str(r["id"]), repr(rule(r))) for r in raw)
    actual = sorted((str(r["url"]), str(r["id"]), repr(r[column])) for r in got)
    mismatches = []
    exp_map = {}
    for r in raw:
        exp_map.setdefault((r["url"], r["id"]), []).append(rule(r))
    act_map = {}
    for r in got:
        act_map.setdefault((r["url"], r["id"]), []).append(r[column])
    for key, values in exp_map.items():
        a = sorted(act_map.get(key, []), key=repr)
        e = sorted(values, key=repr)
        if len(a) != len(e) or not all(R.same(x, y) for x, y in zip(a, e)):
            mismatches.append((key, e, a))
    assert not mismatches, mismatches[:5]
    assert len(expected) == len(actual)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_filters_match_rules(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    raw = load(spark, folder, "listings_raw").collect()
    house = jobs.drop_multi_house(spark, folder).count()
    lot = jobs.drop_multi_lot(spark, folder).count()
    textless = jobs.drop_textless(spark, folder).count()
    assert house == sum(R.keeps_single_house(r) for r in raw)
    assert lot == sum(R.keeps_single_lot(r) for r in raw)
    assert textless == sum(r["title"] is not None and r["description"] is not None for r in raw)


def test_estimate_price_never_exceeds_price(spark, sf001):
    rows = jobs.estimate_price(spark, sf001).collect()
    for r in rows:
        if r["price"] is None or r["price"] == 0:
            assert r["estimated_price"] is None
        else:
            assert r["estimated_price"] == R.round_half_up(r["price"] * 0.98)
            assert r["estimated_price"] <= r["price"]


def test_strip_contact_is_idempotent(spark, odd):
    from pyspark.sql import functions as F

    from landlens.functions.text import strip_contact

    df = load(spark, odd, "listings_raw")
    once = df.select(strip_contact(F.col("description")).alias("d"))
    twice = once.select(F.col("d"), strip_contact(F.col("d")).alias("dd"))
    assert twice.where(F.col("d") != F.col("dd")).count() == 0
