"""Properties of the text and number rules over generated text.

Each example is a batch of generated strings evaluated in one Spark job and
compared with a plain-Python version of the rule.  The strings mix digits,
separators, Vietnamese letters, contact markers and white space, including
newline runs; they are made up for the test.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import python_rules as R
from landlens.functions.numbers import local_number
from landlens.functions.text import one_of, strip_contact

_PIECES = st.sampled_from(
    ["1", "23", "4.5", "1.234,5", ",", ".", " ", "\n", "\n\n\n", "\t", "m²", "tỷ", "triệu",
     "Nhà", "đẹp", "LH", "liên hệ", "Zalo", "recall", "sổ đỏ", "ký gửi", "  ", "0,75", "x"]
)
_TEXTS = st.lists(st.lists(_PIECES, max_size=12).map("".join), min_size=1, max_size=40)
_SETTINGS = settings(max_examples=8, deadline=None,
                     suppress_health_check=[HealthCheck.function_scoped_fixture])


@_SETTINGS
@given(texts=_TEXTS)
def test_local_number_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["n"] for r in df.select("i", local_number(F.col("t")).alias("n")).collect()}
    for i, t in enumerate(texts):
        assert R.same(got[i], R.local_number(t)), (t, got[i])


@_SETTINGS
@given(texts=_TEXTS)
def test_contact_cut_matches_python_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    once = df.select("i", strip_contact(F.col("t")).alias("c"))
    twice = once.select("i", "c", strip_contact(F.col("c")).alias("cc"))
    for r in twice.collect():
        assert r["c"] == R.strip_contact(texts[r["i"]])
        assert r["cc"] == r["c"]


def test_one_of_matches_its_terms_alone():
    terms = ["chữ l", "chữ l hẹp", "chữ t", "hình l", "mới 100%", "c4", "c4"]
    pattern = re.compile(one_of(terms))
    assert pattern.pattern.count("chữ") <= 1
    assert all(pattern.fullmatch(term) for term in terms)
    assert not any(pattern.fullmatch(text) for text in ["", "c", "chữ", "chữ ", "hình t", "chữ t hẹp"])


def test_contact_cut_ignores_the_case_of_every_letter(spark):
    # Made-up texts, one with a Kelvin sign for its K and one with a long s.
    texts = ["a ZALO 1", "b \u212aý gửi", "c \u017fđt 2", "d Số nhà"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_contact(F.col("t")).alias("t")).collect()
    assert [row.t for row in rows] == ["a", "b", "c", "d Số nhà"]
