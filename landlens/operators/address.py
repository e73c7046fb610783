"""Addresses: the raw parts a listing states and their official names.

A listing names its province, district and ward loosely ("Hồ Chí Minh",
"Cu Chi", "Phường 1").  The gazetteer gives the official names; the alias
dictionaries built from it map bare names back to official ones, exactly
or, for districts and wards, by similarity within the parent.

The gazetteer is small and does not grow with the listings, so its
dictionaries are broadcast after a size check.  Fuzzy matching works on the
distinct (province, district) keys of the listings, not on every row, and
its result is joined back.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from landlens.functions.similarity import similarity
from landlens.functions.text import title_case, trim_ws
from landlens.operators.joins import checked_broadcast, fits_broadcast, materialized
from landlens.session import ship_package

# --- raw address parts ------------------------------------------------------


def _comma_parts(col: Column) -> Column:
    return F.transform(F.split(col, ","), trim_ws)


def province_raw(df: DataFrame) -> Column:
    """Breadcrumb 1, else the last comma part of the short address."""
    parts = df["address_parts"]
    from_address = F.element_at(_comma_parts(df["short_address"]), -1)
    return F.when(F.size(parts) > 1, F.get(parts, 1)).otherwise(from_address)


def district_raw(df: DataFrame) -> Column:
    """Breadcrumb 2, else the second-last comma part of the short address."""
    parts = df["address_parts"]
    comma = _comma_parts(df["short_address"])
    from_address = F.when(F.size(comma) >= 2, F.element_at(comma, -2))
    return F.when(F.size(parts) > 2, F.get(parts, 2)).otherwise(from_address)


# Ward words that open a ward part of an address.
WARD_STARTS = ["phường ", "xã ", "thị trấn "]
_WARD_IN_CRUMB = r"(?iU)tại\s+((?:phường|xã|thị trấn)\s+[\p{L}\p{N}_\s\-()]+)"


def ward_raw(df: DataFrame) -> Column:
    """The first address part opening with a ward word, else the ward named
    after "tại" in the last breadcrumb, title-cased."""
    def is_ward(p: Column) -> Column:
        lowered = F.lower(p)
        cond = F.lit(False)
        for start in WARD_STARTS:
            cond = cond | lowered.startswith(start)
        return cond

    from_address = F.get(F.filter(_comma_parts(df["short_address"]), is_ward), 0)
    last_crumb = F.try_element_at(df["address_parts"], F.lit(-1))
    found = F.regexp_extract(last_crumb, _WARD_IN_CRUMB, 1)
    from_crumb = F.when(found != "", trim_ws(title_case(found)))
    return F.coalesce(from_address, from_crumb)


# --- gazetteer -------------------------------------------------------------------


def gazetteer_hierarchy(provinces: DataFrame, districts: DataFrame, wards: DataFrame) -> DataFrame:
    """Each district with its province, each ward with its district and province.

    Inner equi-joins on codes; a parent code stored twice gives two rows.
    """
    p = provinces.select(
        F.col("name").alias("province_name"), F.col("code").alias("province_code")
    )
    d = districts.select(
        F.col("name").alias("district_name"),
        F.col("code").alias("district_code"),
        F.col("province_code"),
        F.col("ord").alias("district_ord"),
    )
    w = wards.select(
        F.col("name").alias("ward_name"),
        F.col("code").alias("ward_code"),
        F.col("district_code"),
        F.col("ord").alias("ward_ord"),
    )
    district_rows = d.join(checked_broadcast(p), "province_code").select(
        "province_name",
        "province_code",
        "district_name",
        "district_code",
        "district_ord",
        F.lit(None).cast("string").alias("ward_name"),
        F.lit(None).cast("string").alias("ward_code"),
        F.lit(None).cast("bigint").alias("ward_ord"),
    )
    ward_rows = (
        w.join(checked_broadcast(d), "district_code")
        .join(checked_broadcast(p), "province_code")
        .select(
            "province_name",
            "province_code",
            "district_name",
            "district_code",
            "district_ord",
            "ward_name",
            "ward_code",
            "ward_ord",
        )
    )
    return district_rows.unionByName(ward_rows)


# Administrative prefixes removed from official names to form aliases.
PROVINCE_PREFIXES = ["Thành phố ", "Tỉnh "]
DISTRICT_PREFIXES = ["Thành phố ", "Thành Phố ", "Quận ", "Huyện ", "Thị xã ", "Thị Xã "]
WARD_PREFIXES = ["Xã ", "Phường ", "Thị trấn ", "Thị Trấn "]
# Aliases the gazetteer cannot derive: (level, province, alias, official name).
MANUAL_ALIASES = [
    ("province", None, "Bà Rịa Vũng Tàu", "Tỉnh Bà Rịa - Vũng Tàu"),
    ("district", "Tỉnh Bà Rịa - Vũng Tàu", "Long Đất", "Huyện Long Đất"),
    ("district", "Thành phố Hồ Chí Minh", "Quận 2", "Thành phố Thủ Đức"),
    ("district", "Thành phố Hồ Chí Minh", "Quận 9", "Thành phố Thủ Đức"),
]


def _strip_prefixes(col: Column, prefixes: list[str]) -> Column:
    for prefix in prefixes:
        col = F.replace(col, F.lit(prefix), F.lit(""))
    return col


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark has no built-in for it)."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def _dictionary(entries: DataFrame, scope: list[str]) -> DataFrame:
    """Order (scope, alias, canonical, ord) entries into alias dictionaries.

    A name counts once, at its first ord.  An alias shared by several names
    maps to the latest of them but keeps the position of the first.
    """
    names = entries.groupBy(*scope, "alias", "canonical").agg(F.min("ord").alias("ord"))
    per_alias = names.groupBy(*scope, "alias").agg(
        F.max_by("canonical", "ord").alias("canonical"), F.min("ord").alias("ord")
    )
    # A dictionary is one province or district: bounded by the gazetteer.
    order = Window.partitionBy(*scope).orderBy("ord", "alias")
    return per_alias.withColumn("pos", F.row_number().over(order)).drop("ord")


def _with_manual(dictionary: DataFrame, level: str, scope: list[str]) -> DataFrame:
    """Add manual aliases: an existing alias is re-pointed in place, a new
    one is appended after the last position."""
    spark = dictionary.sparkSession
    rows = [
        (prov, alias, canonical, i)
        for i, (lvl, prov, alias, canonical) in enumerate(MANUAL_ALIASES)
        if lvl == level
    ]
    manual = spark.createDataFrame(
        rows, "province string, alias string, m_canonical string, m_seq int"
    )
    if not scope:
        manual = manual.drop("province")
    keys = scope + ["alias"]
    joined = dictionary.join(manual, keys, "full_outer")
    last_pos = F.max("pos").over(Window.partitionBy(*scope))
    new_rank = F.sum(F.when(F.col("pos").isNull(), 1).otherwise(0)).over(
        Window.partitionBy(*scope).orderBy(F.col("pos").asc_nulls_last(), "m_seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *keys,
        F.coalesce("m_canonical", "canonical").alias("canonical"),
        F.when(F.col("pos").isNotNull(), F.col("pos"))
        .otherwise(F.coalesce(last_pos, F.lit(0)) + new_rank)
        .cast("int")
        .alias("pos"),
    )


def province_aliases(provinces: DataFrame) -> DataFrame:
    """(alias, canonical, pos) for provinces."""
    entries = provinces.select(
        _strip_prefixes(F.col("name"), PROVINCE_PREFIXES).alias("alias"),
        F.col("name").alias("canonical"),
        F.col("ord"),
    )
    return _with_manual(_dictionary(entries, []), "province", [])


def district_aliases(provinces: DataFrame, districts: DataFrame) -> DataFrame:
    """(province, alias, canonical, pos) for districts, per official province."""
    p = provinces.select(F.col("name").alias("province"), F.col("code").alias("province_code"))
    entries = districts.join(checked_broadcast(p), "province_code").select(
        "province",
        trim_ws(_strip_prefixes(F.col("name"), DISTRICT_PREFIXES)).alias("alias"),
        F.col("name").alias("canonical"),
        F.col("ord"),
    )
    return _with_manual(_dictionary(entries, ["province"]), "district", ["province"])


def ward_aliases(provinces: DataFrame, districts: DataFrame, wards: DataFrame) -> DataFrame:
    """(province, district, alias, canonical, pos) for wards, per official district."""
    ship_package(provinces.sparkSession)
    h = gazetteer_hierarchy(provinces, districts, wards).where(F.col("ward_code").isNotNull())
    entries = h.select(
        F.col("province_name").alias("province"),
        F.col("district_name").alias("district"),
        nfc(trim_ws(_strip_prefixes(F.col("ward_name"), WARD_PREFIXES))).alias("alias"),
        F.col("ward_name").alias("canonical"),
        F.col("ward_ord").alias("ord"),
    )
    return _dictionary(entries, ["province", "district"])


def gazetteer_aliases(provinces: DataFrame, districts: DataFrame, wards: DataFrame) -> DataFrame:
    """All alias dictionaries in one table, keyed by level and parent."""
    nul = F.lit(None).cast("string")
    prov = province_aliases(provinces).select(
        F.lit("province").alias("level"), nul.alias("province"), nul.alias("district"),
        "alias", "canonical", "pos",
    )
    dist = district_aliases(provinces, districts).select(
        F.lit("district").alias("level"), "province", nul.alias("district"),
        "alias", "canonical", "pos",
    )
    ward = ward_aliases(provinces, districts, wards).select(
        F.lit("ward").alias("level"), "province", "district", "alias", "canonical",
        F.col("pos").cast("int"),
    )
    return prov.unionByName(dist).unionByName(ward)


# --- standardisation ---------------------------------------------------------------

# Punctuation dropped from a province before the lookup.
PROVINCE_PUNCTUATION = ".,?!"


def standardize_province(df: DataFrame, provinces: DataFrame, raw: str = "province_raw",
                         out: str = "province") -> DataFrame:
    """Add ``out``: the official name of the province in column ``raw``.

    Unknown names pass through without the punctuation; NULL stays NULL.
    """
    # Stored once: it is both size-checked and joined.
    aliases = materialized(
        province_aliases(provinces).select(
            F.col("alias").alias("_p_alias"), F.col("canonical").alias("_p_name")
        ),
        "province-aliases",
    )
    cleaned = F.translate(F.col(raw), PROVINCE_PUNCTUATION, "")
    return (
        df.withColumn("_p_clean", cleaned)
        .join(checked_broadcast(aliases), F.col("_p_clean") == F.col("_p_alias"), "left")
        .withColumn(out, F.coalesce("_p_name", "_p_clean"))
        .drop("_p_clean", "_p_alias", "_p_name")
    )


# Prefixes under which a district is taken as already official.
OFFICIAL_DISTRICT_PREFIXES = ["Thành phố", "Thành Phố", "Quận", "Huyện", "Thị xã", "Thị Xã", "Đảo"]
# Districts merged into Thủ Đức city.
MERGED_INTO_THU_DUC = ["Quận 2", "Quận 9"]
THU_DUC = "Thành phố Thủ Đức"
# Least similarity (0-100) for a fuzzy alias match.
FUZZY_THRESHOLD = 66.0


def resolve_aliases(keys: DataFrame, dictionary: DataFrame, scope: list[str], value: str,
                    threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Resolve distinct (scope..., value) keys against alias dictionaries.

    An exact alias wins; otherwise the first alias in dictionary order whose
    similarity reaches ``threshold``.  Keys whose scope has no dictionary, or
    with no match, get no row.  Returns (scope..., value, resolved, known).

    Exact matches are an equi-join.  Only keys without one are compared
    with every alias of their scope, and a pair is scored only when the
    lengths allow the threshold (the similarity is at most
    200 × shorter / (sum of lengths)).
    """
    dict_b = checked_broadcast(dictionary)
    key_cols = [*scope, value]
    exact = keys.join(
        dict_b.withColumnRenamed("alias", value), key_cols, "inner"
    ).groupBy(*key_cols).agg(F.min_by("canonical", "pos").alias("resolved"))
    rest = keys.join(exact.select(*key_cols), key_cols, "left_anti")
    # The keys are few bytes but much work, so they are dealt to all cores instead of one small task.
    rest = rest.repartition(keys.sparkSession.sparkContext.defaultParallelism)
    la, lb = F.length(F.col(value)), F.length(F.col("alias"))
    reachable = F.least(la, lb) * 200.0 >= F.lit(threshold) * (la + lb)
    cand = rest.join(dict_b, scope, "inner").where(reachable)
    hits = cand.where(similarity(F.col(value), F.col("alias")) >= threshold)
    fuzzy = hits.groupBy(*key_cols).agg(F.min_by("canonical", "pos").alias("resolved"))
    return exact.unionByName(fuzzy).withColumn("known", F.lit(True))


def standardize_district(df: DataFrame, provinces: DataFrame, districts: DataFrame,
                         raw: str = "district_raw", province: str = "province",
                         out: str = "district") -> DataFrame:
    """Add ``out``: the official district for column ``raw`` within ``province``.

    Rules, first that applies: NULL stays NULL; Quận 2 and Quận 9 become
    Thủ Đức city; a name opening with an administrative prefix passes
    through; an unknown province gives NULL; an exact alias gives its name;
    else the first alias in order with similarity ≥ 66; else NULL.
    """
    d = F.col(raw)
    prefixed = F.lit(False)
    for prefix in OFFICIAL_DISTRICT_PREFIXES:
        prefixed = prefixed | d.startswith(prefix)
    direct = (
        F.when(d.isNull(), F.lit(None))
        .when(d.isin(MERGED_INTO_THU_DUC), F.lit(THU_DUC))
        .when(prefixed, d)
    )
    needs_lookup = d.isNotNull() & ~d.isin(MERGED_INTO_THU_DUC) & ~prefixed

    dictionary = materialized(
        district_aliases(provinces, districts).withColumnRenamed("province", "_prov")
    )
    keys = (
        df.where(needs_lookup & F.col(province).isNotNull())
        .select(F.col(province).alias("_prov"), d.alias("_dist"))
        .distinct()
    )
    resolved = materialized(resolve_aliases(keys, dictionary, ["_prov"], "_dist"))
    lookup = F.broadcast(resolved) if fits_broadcast(resolved) else resolved
    joined = df.join(
        lookup,
        (F.col(province) == F.col("_prov")) & (d == F.col("_dist")),
        "left",
    )
    return joined.withColumn(
        out, F.when(needs_lookup, F.col("resolved")).otherwise(direct)
    ).drop("_prov", "_dist", "resolved", "known")


# Prefixes under which a ward is taken as already official.
OFFICIAL_WARD_PREFIXES = ["Xã", "Phường", "Thị trấn", "Thị Trấn"]
# Ward words looked for in the address when no ward was extracted, in
# order, with the pattern that reads the ward from the lower-cased address.
WARD_IN_ADDRESS = [
    ("xã", r"(?U)(xã [\p{L}\p{N}_\s]+)"),
    ("phường", r"(?U)(phường [\p{L}\p{N}_\s]+)"),
    ("thị trấn", r"(?U)(thị trấn [\p{L}\p{N}_\s]+)"),
]
# The address part, counted from the end, that holds the ward.
WARD_PART_FROM_END = 3


def _capitalize_words(col: Column) -> Column:
    words = F.filter(F.split(trim_ws(col), r"(?U)\s+"), lambda w: w != "")
    return F.array_join(
        F.transform(
            words,
            lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ),
        " ",
    )


def standardize_ward(df: DataFrame, provinces: DataFrame, districts: DataFrame,
                     wards: DataFrame, raw: str = "ward_raw", province: str = "province",
                     district: str = "district", address: str = "short_address",
                     out: str = "ward") -> DataFrame:
    """Add ``out``: the official ward within the listing's district.

    A ward opening with an official prefix passes through; another ward is
    NFC-normalised and matched against the district's aliases, exactly or
    by similarity ≥ 66.  With no ward, the first ward word the address
    holds (xã, phường, thị trấn) is read from it and capitalised; with none
    of them, the third-last address part is matched as above.  Unknown
    provinces or districts, and names without a match, give NULL.

    Matching runs once per distinct (province, district, name), after NFC
    normalisation of those distinct names only.
    """
    w = F.col(raw)
    has_ward = w.isNotNull() & (w != "")
    prefixed = F.lit(False)
    for prefix in OFFICIAL_WARD_PREFIXES:
        prefixed = prefixed | w.startswith(prefix)
    addr = F.col(address)
    addr_lower = F.lower(addr)
    has_addr = addr.isNotNull() & (addr != "")

    from_address = None
    word_found = F.lit(False)
    for word, pattern in WARD_IN_ADDRESS:
        cond = addr_lower.contains(word)
        found = F.regexp_extract(addr_lower, pattern, 1)
        value = F.when(found != "", _capitalize_words(found))
        from_address = (
            F.when(cond, value) if from_address is None else from_address.when(cond, value)
        )
        word_found = word_found | cond
    parts = F.split(addr, ",")
    part_key = F.when(
        F.size(parts) >= WARD_PART_FROM_END,
        trim_ws(F.element_at(parts, -WARD_PART_FROM_END)),
    )
    lookup_key = (
        F.when(has_ward & ~prefixed, w)
        .when(~has_ward & has_addr & ~word_found, part_key)
    )

    spark = df.sparkSession
    ship_package(spark)
    dictionary = materialized(
        ward_aliases(provinces, districts, wards)
        .withColumnRenamed("province", "_prov")
        .withColumnRenamed("district", "_dist")
    )
    staged = df.withColumn("_w_key", lookup_key)
    keys = materialized(
        staged.where(
            F.col("_w_key").isNotNull() & F.col(province).isNotNull() & F.col(district).isNotNull()
        )
        .select(F.col(province).alias("_prov"), F.col(district).alias("_dist"), "_w_key")
        .distinct()
        .withColumn("_w_nfc", nfc(F.col("_w_key")))
    )
    resolved = resolve_aliases(
        keys.select("_prov", "_dist", "_w_nfc").distinct(), dictionary, ["_prov", "_dist"], "_w_nfc"
    )
    by_key = materialized(
        keys.join(resolved, ["_prov", "_dist", "_w_nfc"], "inner").select(
            F.col("_prov").alias("_lk_prov"), F.col("_dist").alias("_lk_dist"),
            F.col("_w_key").alias("_lk_key"), F.col("resolved").alias("_w_resolved"),
        )
    )
    lookup = F.broadcast(by_key) if fits_broadcast(by_key) else by_key
    joined = staged.join(
        lookup,
        (F.col(province) == F.col("_lk_prov"))
        & (F.col(district) == F.col("_lk_dist"))
        & (F.col("_w_key") == F.col("_lk_key")),
        "left",
    )
    result = (
        F.when(has_ward & prefixed, w)
        .when(has_ward, F.col("_w_resolved"))
        .when(~has_addr, F.lit(None))
        .when(word_found, from_address)
        .otherwise(F.col("_w_resolved"))
    )
    return joined.withColumn(out, result).drop(
        "_lk_prov", "_lk_dist", "_lk_key", "_w_key", "_w_resolved"
    )
