"""Misspelt street names, brought to the spelling that is common in their district.

Spellings are compared through an index of their letter pairs.  Two names that
are similar enough share most pairs, so they share one of their rarest few; only
names that meet there are compared letter by letter.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landlens.functions.similarity import similarity
from landlens.functions.text import trim_ws
from landlens.operators.address import nfc
from landlens.operators.joins import checked_broadcast, materialized
from landlens.session import ship_package

STREET_STARTS = ["đường ", "phố ", "quốc lộ ", "đại lộ ", "xa lộ ", "tỉnh lộ "]

#: A spelling gives way to one with so many times its rows and at least this similarity (0 to 100).
TIMES_AS_COMMON = 10
LEAST_SIMILARITY = 90.0

_AREA = ["province", "district"]

# Latin letters with accents, each with its plain letter; đ has no accent to remove.
_ACCENTED = {
    chr(code): unicodedata.normalize("NFD", chr(code))[0]
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
    if len(unicodedata.normalize("NFD", chr(code))) > 1
} | {"đ": "d"}


def _plain(text: Column) -> Column:
    """Composed text in lower case without accents, each run of white space as one blank."""
    letters = F.translate(F.lower(text), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.regexp_replace(F.regexp_replace(letters, r"\p{Mn}+", ""), r"(?U)\s+", " ")


def with_streets(listings: DataFrame, address: str = "short_address") -> DataFrame:
    """Add ``street_raw``, the first part of the address that opens with a street word, and its ``street_key``."""
    ship_package(listings.sparkSession)
    composed = F.when(F.col(address).rlike(r"\p{M}"), nfc(F.col(address))).otherwise(F.col(address))
    parts = F.transform(F.split("_composed", ","), trim_ws)
    opens = lambda part: F.exists(F.array(*map(F.lit, STREET_STARTS)), lambda start: F.startswith(F.lower(part), start))
    # Composing letters moves no comma, so the part has the same position in the text as written.
    nth = F.array_position(F.transform(parts, opens), True).cast("int")
    return (
        listings.withColumn("_composed", composed)
        .withColumn("_nth", F.when(nth > 0, nth))
        .withColumn("street_raw", trim_ws(F.try_element_at(F.split(address, ","), F.col("_nth"))))
        .withColumn("street_key", _plain(F.try_element_at(parts, F.col("_nth"))))
        .drop("_composed", "_nth")
    )


def _rare_pairs(keys: DataFrame, name: str) -> DataFrame:
    """The rarest letter pairs of each key, enough that similar keys share one."""
    # At the least similarity the longer key has at most 110/90 times the letters of the shorter, so at most
    # 2/9 of a key's letters differ, and each difference breaks up two pairs at most.
    enough = F.floor(F.length("key") * (4 / 9) * (100 - LEAST_SIMILARITY) / 10 + 1e-6) + 1
    rarest = Window.partitionBy(*_AREA, "key").orderBy("in_keys", "pair", "copy")
    return (
        keys.withColumn("nth", F.row_number().over(rarest)).filter(F.col("nth") <= enough)
        .select(*_AREA, "pair", "copy", F.col("key").alias(name), F.col("rows").alias(f"{name}_rows"))
    )


def common_spellings(keys: DataFrame) -> DataFrame:
    """For rare spellings the common one that takes their place: ``province``, ``district``, ``key``, ``common``.

    ``keys`` has the number of ``rows`` of each key in a district.  Names with digits are
    left out, as "Đường 12" and "Đường 13" are different streets.
    """
    names = keys.filter(~F.col("key").rlike(r"(?U)\d") & (F.length("key") > 1))
    at = F.explode(F.sequence(F.lit(1), F.length("key") - 1)).alias("at")
    pairs = names.select("*", at).withColumn("pair", F.substring("key", F.col("at"), F.lit(2)))
    copies = Window.partitionBy(*_AREA, "key", "pair").orderBy("at")
    pairs = materialized(pairs.withColumn("copy", F.row_number().over(copies)).drop("at"), "letter-pairs")
    frequency = pairs.groupBy("pair", "copy").agg(F.count("*").alias("in_keys"))
    pairs = materialized(pairs.join(checked_broadcast(frequency), ["pair", "copy"]), "letter-pairs")
    met = (
        _rare_pairs(pairs, "key").join(_rare_pairs(pairs, "common"), [*_AREA, "pair", "copy"])
        .filter(F.col("common_rows") >= TIMES_AS_COMMON * F.col("key_rows"))
        .select(*_AREA, "key", "common", "common_rows")
        .distinct()
        .filter(similarity(F.col("key"), F.col("common")) >= LEAST_SIMILARITY)
    )
    best = F.min_by("common", F.struct(-F.col("common_rows"), F.col("common"))).alias("common")
    return met.groupBy(*_AREA, "key").agg(best)


def standardize_street(listings: DataFrame) -> DataFrame:
    """Add ``street_raw`` and ``street``, the usual way to write that street in the listing's district.

    ``listings`` has official ``province`` and ``district`` and the address.  Spellings are compared
    without case and accents.  A spelling gives way to the most frequent similar
    one that is ten times as common; the result is written as most rows do.
    Without a street, province or district the street stays as written.
    """
    columns = listings.columns
    rows = materialized(with_streets(listings), "streets")
    placed = rows.filter("street_key is not null and province is not null and district is not null")
    written = materialized(
        placed.groupBy(*_AREA, F.col("street_key").alias("key"), "street_raw").agg(F.count("*").alias("rows")), "spellings"
    )
    keys = materialized(written.groupBy(*_AREA, "key").agg(F.sum("rows").alias("rows")), "street-keys")
    usual = F.min_by("street_raw", F.struct(-F.col("rows"), F.col("street_raw"))).alias("street")
    usual = written.groupBy(*_AREA, F.col("key").alias("common")).agg(usual)
    chosen = keys.join(common_spellings(keys), [*_AREA, "key"], "left").withColumn("common", F.coalesce("common", "key"))
    chosen = materialized(chosen.join(usual, [*_AREA, "common"]).select(*_AREA, F.col("key").alias("street_key"), "street"), "usual-streets")
    joined = rows.join(checked_broadcast(chosen), [*_AREA, "street_key"], "left")
    return joined.select(*columns, "street_raw", F.coalesce("street", "street_raw").alias("street"))
