"""Jobs that value listings: the building and land attributes one by one,
and the complete house and land valuation tables.

Each job takes a session and the folder holding the tables.  Attribute
jobs return (url, id, attribute) per stored listing row; the valuation
jobs run the whole flow of ``landlens.plans.valuation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.functions.nested import bind
from landlens.functions.text import strip_contact
from landlens.operators import address, attributes as attr, building, frontage, texts, valuation
from landlens.plans import valuation as flow
from landlens.session import fresh_dir
from landlens.sources.comparables import read_comparables
from landlens.sources.tables import load


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "listings_raw")


def _gazetteer(spark: SparkSession, tables_dir: str):
    return tuple(load(spark, tables_dir, t) for t in ("provinces", "districts", "wards"))


def _per_listing(df: DataFrame, **cols) -> DataFrame:
    return df.select("url", "id", *[c.alias(name) for name, c in cols.items()])


def _cut(df: DataFrame) -> DataFrame:
    """Listings with the description cut at the contact block, as the
    building attributes read it."""
    return df.withColumn("description", strip_contact(F.col("description")))


def _with_texts(df: DataFrame) -> DataFrame:
    """``df`` with the text variants stored as columns, so each rule reads
    them instead of rebuilding them (unused ones are pruned)."""
    return texts.with_texts(df)


# --- address ----------------------------------------------------------------------------


def extract_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    return _per_listing(df, street=frontage.street(df))


def classify_frontage(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    return _per_listing(df, frontage=frontage.frontage(df))


def extract_address_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    return _per_listing(df, address_detail=frontage.address_detail(df, frontage.frontage(df)))


def standardize_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Official province, district and ward of every listing row."""
    df = _listings(spark, tables_dir)
    provinces, districts, wards = _gazetteer(spark, tables_dir)
    raw = df.select(
        "url",
        "id",
        "short_address",
        address.province_raw(df).alias("province_raw"),
        address.district_raw(df).alias("district_raw"),
        address.ward_raw(df).alias("ward_raw"),
    )
    std = address.standardize_province(raw, provinces)
    std = address.standardize_district(std, provinces, districts)
    std = address.standardize_ward(std, provinces, districts, wards)
    return std.select("url", "id", "province", "district", "ward_raw", "ward")


# --- common attributes ---------------------------------------------------------------


def extract_lane_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    return _per_listing(df, lane_width_m=building.lane_width(df, building.cut_lower_dot_text(df)))


def extract_road_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    front = frontage.frontage(df)
    return _per_listing(
        df, road_distance_m=frontage.road_distance(df, attr.cut_lower_text(df), front)
    )


# --- house building ------------------------------------------------------------------


def classify_house_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    return _per_listing(df, shape=building.plot_shape(attr.cut_lower_text(df)))


def estimate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    return _per_listing(df, remaining_quality=building.remaining_quality(attr.cut_lower_text(df)))


def estimate_build_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_cut(_listings(spark, tables_dir)))
    return _per_listing(df, build_cost_m2=building.construction_cost(df, attr.floors(df)))


def estimate_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    return _per_listing(
        df, footprint_m2=building.footprint(building.cut_description_lower(df), attr.area_m2(df))
    )


def extract_floor_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    text = building.cut_description_lower(df)
    return _per_listing(
        df,
        floor_area_m2=building.floor_area(
            text, building.footprint(text, attr.area_m2(df)), attr.floors(df)
        ),
    )


# --- land ------------------------------------------------------------------------------


def categorize_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    return _per_listing(
        df, land_category=bind(building.cut_lower_dot_text(df), building.land_category)
    )


def drop_built_up_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that are not built-up land (unknown category kept)."""
    df = _listings(spark, tables_dir)
    tagged = df.withColumn(
        "land_category", bind(building.cut_lower_dot_text(df), building.land_category)
    )
    return flow.drop_built_up_land(tagged)


def classify_land_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    return _per_listing(
        df, shape=building.plot_shape(attr.title_then_cut_description(df), default=None)
    )


def classify_land_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    return _per_listing(
        df, land_use=building.land_use(building.cut_lower_dot_text(df), df["short_address"])
    )


def land_building_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storeys, quality, cost and floor area of every listing read as land."""
    df = _with_texts(_cut(_listings(spark, tables_dir)))
    text = building.cut_description_lower(df)
    category = building.land_category(building.cut_lower_dot_text(df))
    defaults = building.land_defaults(
        category,
        building.remaining_quality(attr.cut_lower_text(df)),
        building.floor_area(text, building.footprint(text, attr.area_m2(df)), attr.floors(df)),
    )
    return _per_listing(df, land_category=category, **defaults)


# --- valuation ---------------------------------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str):
    provinces, districts, wards = _gazetteer(spark, tables_dir)
    comparables = read_comparables(load(spark, tables_dir, "comparables"))
    return _listings(spark, tables_dir), provinces, districts, wards, comparables


def location_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_texts(_listings(spark, tables_dir))
    lane = building.lane_width(df, building.cut_lower_dot_text(df))
    dist = frontage.road_distance(df, attr.cut_lower_text(df), frontage.frontage(df))
    return _per_listing(
        df, road_distance_m=dist, lane_width_m=lane, location_tier=valuation.location_tier(dist, lane)
    )


def clean_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The house valuation table: complete rows only."""
    return flow.valuations(*_inputs(spark, tables_dir), mode=flow.HOUSE)


def clean_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bare-land valuation table: complete rows only."""
    return flow.valuations(*_inputs(spark, tables_dir), mode=flow.LAND)


def project_valuation_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House valuation rows before the completeness filter."""
    return flow.valuations(*_inputs(spark, tables_dir), mode=flow.HOUSE, complete_only=False)


def business_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    houses = project_valuation_schema(spark, tables_dir)
    return houses.select("url", "district", "road_distance_m", "lane_width_m",
                         "business_advantage")


def land_unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    houses = project_valuation_schema(spark, tables_dir)
    return houses.select("url", "estimated_price", "area_m2", "build_cost_m2",
                         "remaining_quality", "floor_area_m2", "land_unit_price")


def require_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow.require_complete(project_valuation_schema(spark, tables_dir))


def export_valuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the house valuations under their export headers and read them back."""
    path = fresh_dir(spark, "valuations")
    flow.export_headers(clean_houses(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
