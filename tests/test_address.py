"""Gazetteer dictionaries and address standardisation against plain Python."""

from __future__ import annotations

import re
import unicodedata

import pytest

import python_rules as R
from landlens.operators.address import resolve_aliases
from landlens.plans import listing_jobs as jobs
from landlens.sources.tables import load

MANUAL = [
    ("district", "Tỉnh Bà Rịa - Vũng Tàu", "Long Đất", "Huyện Long Đất"),
    ("district", "Thành phố Hồ Chí Minh", "Quận 2", "Thành phố Thủ Đức"),
    ("district", "Thành phố Hồ Chí Minh", "Quận 9", "Thành phố Thủ Đức"),
]


def _strip(name, prefixes):
    for p in prefixes:
        name = name.replace(p, "")
    return name


def python_dictionaries(spark, folder):
    provs = sorted(load(spark, folder, "provinces").collect(), key=lambda r: r["ord"])
    dists = sorted(load(spark, folder, "districts").collect(), key=lambda r: r["ord"])
    wards = sorted(load(spark, folder, "wards").collect(), key=lambda r: r["ord"])
    prov_dict = {}
    for p in provs:
        prov_dict[_strip(p["name"], ["Thành phố ", "Tỉnh "])] = p["name"]
    prov_dict["Bà Rịa Vũng Tàu"] = "Tỉnh Bà Rịa - Vũng Tàu"
    by_code = {}
    for p in provs:
        by_code.setdefault(p["code"], []).append(p["name"])
    dist_dict = {}
    for d in dists:
        for pname in by_code.get(d["province_code"], []):
            alias = _strip(d["name"], ["Thành phố ", "Thành Phố ", "Quận ", "Huyện ", "Thị xã ", "Thị Xã "]).strip()
            dist_dict.setdefault(pname, {})[alias] = d["name"]
    for _, prov, alias, canon in MANUAL:
        dist_dict.setdefault(prov, {})[alias] = canon
    d_by_code = {}
    for d in dists:
        for pname in by_code.get(d["province_code"], []):
            d_by_code.setdefault(d["code"], []).append((pname, d["name"]))
    ward_dict = {}
    for w in wards:
        for pname, dname in d_by_code.get(w["district_code"], []):
            alias = unicodedata.normalize(
                "NFC", _strip(w["name"], ["Xã ", "Phường ", "Thị trấn ", "Thị Trấn "]).strip()
            )
            ward_dict.setdefault((pname, dname), {})[alias] = w["name"]
    return prov_dict, dist_dict, ward_dict


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_aliases_match_python_dictionaries(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    prov_dict, dist_dict, ward_dict = python_dictionaries(spark, folder)
    expected = set()
    for i, (a, c) in enumerate(prov_dict.items(), 1):
        expected.add(("province", None, None, a, c, i))
    for prov, d in dist_dict.items():
        for i, (a, c) in enumerate(d.items(), 1):
            expected.add(("district", prov, None, a, c, i))
    for (prov, dist), d in ward_dict.items():
        for i, (a, c) in enumerate(d.items(), 1):
            expected.add(("ward", prov, dist, a, c, i))
    got = {tuple(r) for r in jobs.gazetteer_aliases(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_standardize_district_matches_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    prov_dict, dist_dict, _ = python_dictionaries(spark, folder)
    prefixes = ("Thành phố", "Thành Phố", "Quận", "Huyện", "Thị xã", "Thị Xã", "Đảo")

    def std_prov(v):
        if v is None:
            return None
        for ch in ".,?!":
            v = v.replace(ch, "")
        return prov_dict.get(v, v)

    def std_dist(d, p):
        if d is None:
            return None
        if d in ("Quận 2", "Quận 9"):
            return "Thành phố Thủ Đức"
        if d.startswith(prefixes):
            return d
        if p not in dist_dict:
            return None
        aliases = dist_dict[p]
        if d in aliases:
            return aliases[d]
        for a, c in aliases.items():
            if R.similarity(d, a) >= 66:
                return c
        return None

    raw = load(spark, folder, "listings_raw").collect()
    expected = sorted(
        (r["url"], r["id"] or "", str(std_dist(R.district_raw(r), std_prov(R.province_raw(r)))))
        for r in raw
    )
    got = sorted(
        (r["url"], r["id"] or "", str(r["district"]))
        for r in jobs.standardize_district(spark, folder).collect()
    )
    assert got == expected
    provs = sorted((r["url"], r["id"] or "", str(std_prov(R.province_raw(r)))) for r in raw)
    got_p = sorted(
        (r["url"], r["id"] or "", str(r["province"]))
        for r in jobs.standardize_province(spark, folder).collect()
    )
    assert got_p == provs


def test_similarity_examples():
    assert round(R.similarity("Cu Chi", "Củ Chi"), 1) == 83.3
    assert round(R.similarity("Tân Ph", "Tân Bình"), 1) == 71.4


def test_spark_similarity_matches_python(spark):
    from pyspark.sql import functions as F

    from landlens.functions.similarity import similarity

    pairs = [("Cu Chi", "Củ Chi"), ("Tân Ph", "Tân Bình"), ("", ""), ("", "a"), ("abc", "abc"),
             ("Quận 12", "12"), ("Thủ Đức", "Thu Duc"), ("xyz", "Long Đất")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select("a", "b", similarity(F.col("a"), F.col("b")).alias("s")).collect()
    for r in got:
        assert abs(r["s"] - R.similarity(r["a"], r["b"])) < 1e-9


def _python_standardizers(prov_dict, dist_dict, ward_dict):
    prefixes = ("Thành phố", "Thành Phố", "Quận", "Huyện", "Thị xã", "Thị Xã", "Đảo")

    def std_prov(v):
        if v is None:
            return None
        for ch in ".,?!":
            v = v.replace(ch, "")
        return prov_dict.get(v, v)

    def fuzzy(value, aliases):
        if value in aliases:
            return aliases[value]
        for a, c in aliases.items():
            if R.similarity(value, a) >= 66:
                return c
        return None

    def std_dist(d, p):
        if d is None:
            return None
        if d in ("Quận 2", "Quận 9"):
            return "Thành phố Thủ Đức"
        if d.startswith(prefixes):
            return d
        if p not in dist_dict:
            return None
        return fuzzy(d, dist_dict[p])

    def match_ward(w, d, p):
        if (p, d) not in ward_dict:
            return None
        return fuzzy(unicodedata.normalize("NFC", w), ward_dict[(p, d)])

    def std_ward(w, d, p, address):
        if w:
            if w.startswith(("Xã", "Phường", "Thị trấn", "Thị Trấn")):
                return w
            return match_ward(w, d, p)
        if not address:
            return None
        low = address.lower()
        for word in ("xã", "phường", "thị trấn"):
            if word in low:
                m = re.search(f"({word} [\\w\\s]+)", low)
                return " ".join(x.capitalize() for x in m.group(0).split()) if m else None
        parts = address.split(",")
        if len(parts) >= 3:
            return match_ward(parts[-3].strip(), d, p)
        return None

    return std_prov, std_dist, std_ward


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_standardize_ward_matches_python(spark, request, folder_fixture):
    from landlens.plans import listing_jobs, valuation_jobs

    folder = request.getfixturevalue(folder_fixture)
    std_prov, std_dist, std_ward = _python_standardizers(*python_dictionaries(spark, folder))
    wards = {(r["url"], r["id"]): r["ward_raw"] for r in listing_jobs.extract_ward(spark, folder).collect()}
    expected = []
    for r in load(spark, folder, "listings_raw").collect():
        p = std_prov(R.province_raw(r))
        d = std_dist(R.district_raw(r), p)
        expected.append((r["url"], r["id"] or "", str(std_ward(wards[(r["url"], r["id"])], d, p, r["short_address"]))))
    got = sorted(
        (r["url"], r["id"] or "", str(r["ward"]))
        for r in valuation_jobs.standardize_ward(spark, folder).collect()
    )
    assert got == sorted(expected)


def test_names_without_an_exact_alias_are_compared_in_several_tasks(spark):
    keys = spark.createDataFrame([("p", f"long thanh {i}") for i in range(200)], "scope string, name string")
    aliases = spark.createDataFrame([("p", "long thanh", "Long Thành", 0)], "scope string, alias string, canonical string, pos int")
    found = resolve_aliases(keys, aliases, ["scope"], "name")
    rows = found.collect()
    assert len(rows) == 200 and {row.resolved for row in rows} == {"Long Thành"}
    assert "RoundRobinPartitioning" in found._jdf.queryExecution().executedPlan().toString()
