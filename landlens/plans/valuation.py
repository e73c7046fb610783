"""Raw listings to a valuation table: one row per house or bare-land offer.

The flow, as one lazy plan per run:

1. de-duplicate exact repeats and keep listings with a title and description;
2. keep single-property offers (houses), or bare land that is not built up;
3. read province, district, ward, street and address detail, and map them
   to official gazetteer names;
4. read price, date, area, width, frontage count, lane width and distance
   to the main road, then cut the contact block off the description;
5. read the building: storeys, shape, quality, cost and floor area (house),
   or the defaults of the land category (land);
6. impute missing width from comparables and depth from area and width;
7. value: estimated price, business advantage, land price per m²;
8. project the 31 output columns and keep complete rows.

Only step 1 (one shuffle on the listing columns) and the gazetteer and
comparable lookups in steps 3 and 6 move data; those lookups run on the
distinct keys of the listings and join back by broadcast when the key set
is proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.operators import address, attributes as attr, building, filters, frontage
from landlens.operators import imputation, texts, valuation
from landlens.functions.nested import bind
from landlens.functions.text import clauses, strip_contact
from landlens.operators.joins import materialized

HOUSE = "house"
LAND = "land"

# Constant columns of every valuation row.
STATUS_FOR_SALE = "Đang rao bán"
UNIT_TYPE_PER_M2 = "đ/m2"

# The valuation table: our column name, its export header and its type.
VALUATION_COLUMNS = [
    ("province", "Tỉnh/Thành phố", "string"),
    ("district", "Thành phố/Quận/Huyện/Thị xã", "string"),
    ("ward", "Xã/Phường/Thị trấn", "string"),
    ("street", "Đường phố", "string"),
    ("address_detail", "Chi tiết", "string"),
    ("url", "Nguồn thông tin", "string"),
    ("status", "Tình trạng giao dịch", "string"),
    ("posted_date", "Thời điểm giao dịch/rao bán", "string"),
    ("contact", "Thông tin liên hệ", "string"),
    ("price", "Giá rao bán/giao dịch", "double"),
    ("estimated_price", "Giá ước tính", "double"),
    ("unit_type", "Loại đơn giá (đ/m2 hoặc đ/m ngang)", "string"),
    ("land_unit_price", "Đơn giá đất", "double"),
    ("business_advantage", "Lợi thế kinh doanh", "string"),
    ("floors", "Số tầng công trình", "int"),
    ("floor_area_m2", "Tổng diện tích sàn", "double"),
    ("build_cost_m2", "Đơn giá xây dựng", "bigint"),
    ("year_built", "Năm xây dựng", "int"),
    ("remaining_quality", "Chất lượng còn lại", "double"),
    ("area_m2", "Diện tích đất (m2)", "double"),
    ("width_m", "Kích thước mặt tiền (m)", "double"),
    ("length_m", "Kích thước chiều dài (m)", "double"),
    ("facade_count", "Số mặt tiền tiếp giáp", "int"),
    ("shape", "Hình dạng", "string"),
    ("lane_width_m", "Độ rộng ngõ/ngách nhỏ nhất (m)", "double"),
    ("road_distance_m", "Khoảng cách tới trục đường chính (m)", "double"),
    ("land_use", "Mục đích sử dụng đất", "string"),
    ("description", "Yếu tố khác", "string"),
    ("latitude", "Tọa độ (vĩ độ)", "double"),
    ("longitude", "Tọa độ (kinh độ)", "double"),
    ("image_urls", "Hình ảnh của bài đăng", "array<string>"),
]

# Columns a complete valuation row must have.
REQUIRED_COLUMNS = [
    "province", "district", "ward", "street", "address_detail", "url", "posted_date", "price",
    "estimated_price", "land_unit_price", "business_advantage", "area_m2", "width_m",
    "length_m", "facade_count", "shape", "lane_width_m", "road_distance_m", "land_use",
    "latitude", "longitude",
]


# --- stages --------------------------------------------------------------------------


def select_offers(listings: DataFrame, mode: str) -> DataFrame:
    """Distinct listings with text that offer one property of the kind.

    Land offers get ``land_category``; built-up land (2) is dropped, an
    unknown category is kept.
    """
    base = filters.drop_textless(filters.dedupe_listings(listings))
    if mode == HOUSE:
        return filters.drop_multi_house(base)
    land = filters.drop_multi_lot(base)
    land = land.withColumn(
        "land_category", bind(building.cut_lower_dot_text(land), building.land_category)
    )
    return drop_built_up_land(land)


def drop_built_up_land(land: DataFrame, category: str = "land_category") -> DataFrame:
    """Drop built-up land (category 2); rows of unknown category stay."""
    return land.where(~F.col(category).eqNullSafe(building.BUILT_UP_CATEGORY))


def with_address_parts(df: DataFrame) -> DataFrame:
    """Add the address as written: raw province, district and ward, the
    street, the street-or-alley frontage and the address detail."""
    df = df.withColumns(
        {
            "province_raw": address.province_raw(df),
            "district_raw": address.district_raw(df),
            "ward_raw": address.ward_raw(df),
            "street": frontage.street(df),
        }
    )
    df = df.withColumn("frontage", frontage.frontage(df))
    return df.withColumn(
        "address_detail", frontage.address_detail(df, F.col("frontage"))
    )


def with_official_address(df: DataFrame, provinces: DataFrame, districts: DataFrame,
                          wards: DataFrame) -> DataFrame:
    """Add official province, district and ward names from the gazetteer."""
    df = address.standardize_province(df, provinces)
    df = address.standardize_district(df, provinces, districts)
    return address.standardize_ward(df, provinces, districts, wards)


def with_common_attributes(df: DataFrame) -> DataFrame:
    """Add price, date, area, width, facades, lane width and road distance,
    then replace the description by its contact-free cut."""
    df = df.withColumns(
        {
            "posted_date": attr.posted_date(df),
            "price": attr.price(df),
            "facade_count": attr.facade_count(df),
            "area_m2": attr.area_m2(df),
            "width_m": attr.width_m(df),
            "lane_width_m": building.lane_width(df, building.cut_lower_dot_text(df)),
            "road_distance_m": frontage.road_distance(
                df, attr.cut_lower_text(df), F.col("frontage")
            ),
        }
    )
    return df.withColumn("description", strip_contact(F.col("description")))


def with_house_building(df: DataFrame) -> DataFrame:
    """Storeys, shape, quality, construction cost, land use and floor area of a house."""
    # Shape and quality read the same clauses, which are cut once.
    df = df.withColumn("_told", bind(clauses(attr.cut_lower_text(df)), lambda said: F.struct(
        building.shape_said(said).alias("shape"), building.quality_said(said).alias("quality"))))
    df = df.withColumns(
        {
            "floors": attr.floors(df),
            "shape": F.col("_told.shape"),
            "remaining_quality": F.col("_told.quality"),
            "land_use": building.house_land_use(attr.cut_lower_text(df)),
            "_footprint": building.footprint(building.cut_description_lower(df), F.col("area_m2")),
        }
    )
    return df.withColumns(
        {
            "build_cost_m2": building.construction_cost(df, F.col("floors")),
            "floor_area_m2": building.floor_area(
                building.cut_description_lower(df), F.col("_footprint"), F.col("floors")
            ),
        }
    ).drop("_footprint", "_told")


def with_land_building(df: DataFrame) -> DataFrame:
    """Shape and land use of a land offer, and building columns from its category."""
    text = attr.title_then_cut_description(df)
    footprint = building.footprint(building.cut_description_lower(df), F.col("area_m2"))
    stated_floor_area = building.floor_area(
        building.cut_description_lower(df), footprint, attr.floors(df)
    )
    defaults = building.land_defaults(
        F.col("land_category"),
        building.remaining_quality(attr.cut_lower_text(df)),
        stated_floor_area,
    )
    return df.withColumns(
        {
            **defaults,
            "shape": building.plot_shape(text, default=None),
            "land_use": building.land_use(building.cut_lower_dot_text(df), F.col("short_address")),
        }
    )


# Columns the lookups and the output need from the per-listing attributes.
_KEPT_FOR_OUTPUT = [
    "url", "short_address", "province_raw", "district_raw", "ward_raw", "street",
    "address_detail", "posted_date", "price", "facade_count", "area_m2", "width_m",
    "lane_width_m", "road_distance_m", "description", "floors", "shape", "remaining_quality",
    "land_use", "build_cost_m2", "floor_area_m2", "latitude", "longitude", "image_urls",
]


def listing_attributes(listings: DataFrame, mode: str = HOUSE) -> DataFrame:
    """Every per-listing attribute of the offers of one kind, in one projection.

    Nothing here needs another table, so the attributes are computed in a
    single pass over the selected offers.
    """
    df = select_offers(listings, mode)
    df = texts.with_texts(df, ["lower", "cut_lower", "cut_lower_dot", "dot"])
    df = with_address_parts(df)
    df = with_common_attributes(df)
    # The building rules read the description without its contact block.
    df = texts.with_texts(df, ["cut_lower", "title_cut", "desc_cut_lower", "dot"])
    df = with_house_building(df) if mode == HOUSE else with_land_building(df)
    return df.select(*_KEPT_FOR_OUTPUT)


def with_dimensions(df: DataFrame, comparables: DataFrame) -> DataFrame:
    """Width from comparables where missing, then depth from area and width."""
    df = imputation.impute_width(df, comparables)
    df = df.withColumn("length_m", F.lit(None).cast("double"))
    return imputation.impute_length(df)


def with_valuation(df: DataFrame) -> DataFrame:
    """Estimated price, business advantage and land price per m²."""
    df = df.withColumn("estimated_price", attr.estimated_price(F.col("price")))
    tier = valuation.location_tier(F.col("road_distance_m"), F.col("lane_width_m"))
    return df.withColumns(
        {
            "business_advantage": valuation.business_advantage(tier, F.col("district")),
            "land_unit_price": valuation.land_unit_price(
                F.col("estimated_price"),
                F.col("area_m2"),
                F.col("build_cost_m2"),
                F.col("remaining_quality"),
                F.col("floor_area_m2"),
            ),
        }
    )


def project_valuation_schema(df: DataFrame) -> DataFrame:
    """The 31 valuation columns, in order, with the constant columns added."""
    constants = {
        "status": F.lit(STATUS_FOR_SALE),
        "contact": F.lit(None),
        "unit_type": F.lit(UNIT_TYPE_PER_M2),
        "year_built": F.lit(None),
    }
    return df.select(
        *[
            (constants[name] if name in constants else F.col(name)).cast(kind).alias(name)
            for name, _, kind in VALUATION_COLUMNS
        ]
    )


def require_complete(df: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows with a value in every required column (NaN counts as missing)."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for name in columns:
        col = F.col(name)
        present = col.isNotNull()
        if types.get(name) in ("double", "float"):
            present = present & ~F.isnan(col)
        cond = cond & present
    return df.where(cond)


def export_headers(df: DataFrame) -> DataFrame:
    """The valuation table under its Vietnamese export headers."""
    return df.select(*[F.col(name).alias(header) for name, header, _ in VALUATION_COLUMNS])


# Required columns that no lookup adds or fills, the cheap ones first.
_SETTLED_BY_LISTING = ["posted_date", "latitude", "longitude", "area_m2", "price", "lane_width_m"]


def valuations(listings: DataFrame, provinces: DataFrame, districts: DataFrame,
               wards: DataFrame, comparables: DataFrame, mode: str = HOUSE,
               complete_only: bool = True) -> DataFrame:
    """The valuation table of the house (``mode="house"``) or land offers.

    The per-listing attributes are computed once and stored in the shared
    checkpoint folder; the gazetteer and comparable lookups then read that
    copy, so the text rules never run twice and a lost executor re-reads
    stored attributes instead of re-parsing listings.
    """
    if mode not in (HOUSE, LAND):
        raise ValueError(f"mode must be {HOUSE!r} or {LAND!r}")
    df = listing_attributes(listings, mode)
    if complete_only:
        # Rows that can't become complete are left out before the costly text rules run on them.
        df = require_complete(df, _SETTLED_BY_LISTING + (["shape"] if mode == LAND else []))
    df = materialized(df)
    df = with_official_address(df, provinces, districts, wards)
    df = with_dimensions(df, comparables)
    df = with_valuation(df)
    out = project_valuation_schema(df)
    return require_complete(out) if complete_only else out
