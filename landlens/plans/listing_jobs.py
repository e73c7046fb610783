"""Jobs over the stored raw listings.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Per-listing attributes are one narrow projection over the
listing scan (no shuffle); only de-duplication and the gazetteer lookups
move data between executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.operators import address, attributes as attr, filters, texts
from landlens.sources.listings import read_listings as read_listings_table
from landlens.sources.listings import union_batches as union_listing_batches
from landlens.schemas import RAW_LISTING_FIELDS
from landlens.sources.tables import load


# SQL stating the expected result (DuckDB, tables as views under their names) of the jobs
# whose result plain SQL states exactly; tests compare the jobs with it.

# Listings with both a title and a description.
LISTINGS_WITH_TEXT_SQL = """
SELECT * FROM listings_raw WHERE title IS NOT NULL AND description IS NOT NULL
"""

# One row per distinct combination of the eleven raw-listing fields.
DISTINCT_LISTINGS_SQL = """
SELECT DISTINCT url, title, id, latitude, longitude, short_address, address_parts,
       main_info, description, other_info, image_urls
FROM listings_raw
"""

# Every stored listing row once per occurrence.
ALL_LISTING_BATCHES_SQL = """
SELECT * FROM listings_raw
"""

# Provinces, districts and wards as one dimension with their parent codes.
ADMIN_UNITS_SQL = """
SELECT 'province' AS level, name, code, CAST(NULL AS VARCHAR) AS parent_code, status, ord
FROM provinces
UNION ALL SELECT 'district', name, code, province_code, status, ord FROM districts
UNION ALL SELECT 'ward', name, code, district_code, status, ord FROM wards
"""

# Each district with its province; each ward with its district and province.
ADMIN_HIERARCHY_SQL = """
SELECT p.name AS province_name, p.code AS province_code, d.name AS district_name,
       d.code AS district_code, d.ord AS district_ord, CAST(NULL AS VARCHAR) AS ward_name,
       CAST(NULL AS VARCHAR) AS ward_code, CAST(NULL AS BIGINT) AS ward_ord
FROM districts d JOIN provinces p ON p.code = d.province_code
UNION ALL
SELECT p.name, p.code, d.name, d.code, d.ord, w.name, w.code, w.ord
FROM wards w JOIN districts d ON d.code = w.district_code
             JOIN provinces p ON p.code = d.province_code
"""


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "listings_raw")


def _per_listing(df: DataFrame, **cols) -> DataFrame:
    return df.select("url", "id", *[c.alias(name) for name, c in cols.items()])


def strip_contact_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The description without the seller's contact block."""
    df = _listings(spark, tables_dir)
    return _per_listing(df, description_clean=attr.description_clean(df))


def extract_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _listings(spark, tables_dir)
    return _per_listing(df, province_raw=address.province_raw(df))


def extract_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _listings(spark, tables_dir)
    return _per_listing(df, district_raw=address.district_raw(df))


def extract_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _listings(spark, tables_dir)
    return _per_listing(df, ward_raw=address.ward_raw(df))


def extract_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _listings(spark, tables_dir)
    return _per_listing(df, area_m2=attr.area_m2(df))


def extract_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _listings(spark, tables_dir)
    return _per_listing(df, price=attr.price(df))


def extract_posted_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _listings(spark, tables_dir)
    return _per_listing(df, posted_date=attr.posted_date(df))


def extract_floors(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = texts.with_texts(_listings(spark, tables_dir))
    return _per_listing(df, floors=attr.floors(df))


def extract_facade_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = texts.with_texts(_listings(spark, tables_dir))
    return _per_listing(df, facade_count=attr.facade_count(df))


def extract_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = texts.with_texts(_listings(spark, tables_dir))
    return _per_listing(df, width_m=attr.width_m(df))


def extract_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = texts.with_texts(_listings(spark, tables_dir))
    return _per_listing(df, length_m=attr.length_m(df))


def classify_house_land_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = texts.with_texts(_listings(spark, tables_dir))
    return _per_listing(df, land_use=attr.house_land_use(df))


def estimate_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _listings(spark, tables_dir)
    priced = df.select("url", "id", attr.price(df).alias("price"))
    return priced.withColumn("estimated_price", attr.estimated_price(F.col("price")))


def drop_textless(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.drop_textless(_listings(spark, tables_dir))


def drop_multi_house(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.drop_multi_house(_listings(spark, tables_dir))


def drop_multi_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.drop_multi_lot(_listings(spark, tables_dir))


def dedupe_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.dedupe_listings(_listings(spark, tables_dir))


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listings_table(_listings(spark, tables_dir))


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing batches combined into one table.

    The stored table holds the batches of all fetch workers; here it is
    read as two groups of batches (even and odd batch numbers, which
    together hold every row) and combined again.
    """
    df = _listings(spark, tables_dir)
    even = F.coalesce(F.col("batch_no") % 2 == 0, F.lit(False))
    return union_listing_batches([df.where(even), df.where(~even)])


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each stage of the house flow, counted in one pass.

    Grouping by the eleven raw-listing fields gives the distinct rows with
    their multiplicity (partial aggregation collapses repeats before the
    shuffle); the sum of the multiplicities is the stored row count, and
    the later stages are nested filters over the distinct rows.
    """
    df = _listings(spark, tables_dir)
    groups = df.groupBy(*RAW_LISTING_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    with_text = F.col("title").isNotNull() & F.col("description").isNotNull()
    single = filters.single_house(F.col("title"), F.col("description"))
    counts = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("read"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(with_text).alias("with_text"),
        F.count_if(with_text & single).alias("single_house"),
    )
    stages = ["read", "distinct", "with_text", "single_house"]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("stage"), F.col(name).cast("bigint").alias("rows"))
                    for name in stages
                ]
            )
        )
    )


# --- gazetteer ----------------------------------------------------------------------


def _gazetteer(spark: SparkSession, tables_dir: str):
    return (
        load(spark, tables_dir, "provinces"),
        load(spark, tables_dir, "districts"),
        load(spark, tables_dir, "wards"),
    )


def read_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    from landlens.sources.gazetteer import read_gazetteer as read

    return read(*_gazetteer(spark, tables_dir))


def gazetteer_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address.gazetteer_hierarchy(*_gazetteer(spark, tables_dir))


def gazetteer_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address.gazetteer_aliases(*_gazetteer(spark, tables_dir))


def standardize_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _listings(spark, tables_dir)
    provinces = load(spark, tables_dir, "provinces")
    raw = df.select("url", "id", address.province_raw(df).alias("province_raw"))
    return address.standardize_province(raw, provinces)


def standardize_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _listings(spark, tables_dir)
    provinces = load(spark, tables_dir, "provinces")
    districts = load(spark, tables_dir, "districts")
    raw = df.select(
        "url",
        "id",
        address.province_raw(df).alias("province_raw"),
        address.district_raw(df).alias("district_raw"),
    )
    std = address.standardize_province(raw, provinces)
    out = address.standardize_district(std, provinces, districts)
    return out.select("url", "id", "district_raw", "district")
