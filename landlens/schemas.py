"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

SUMMARY_ITEM = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ext", T.StringType()),
    ]
)

SPEC_ENTRY = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

# The eleven fields of a raw listing, in stored order.
RAW_LISTING_FIELDS = [
    "url",
    "title",
    "id",
    "latitude",
    "longitude",
    "short_address",
    "address_parts",
    "main_info",
    "description",
    "other_info",
    "image_urls",
]

# Raw listings as stored: specifications as an ordered entry list, plus the
# load time and load batch.
STORED_LISTING = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("short_address", T.StringType()),
        T.StructField("address_parts", T.ArrayType(T.StringType())),
        T.StructField("main_info", T.ArrayType(SUMMARY_ITEM)),
        T.StructField("description", T.StringType()),
        T.StructField("other_info", T.ArrayType(SPEC_ENTRY)),
        T.StructField("image_urls", T.ArrayType(T.StringType())),
        T.StructField("scraped_at", T.TimestampNTZType()),
        T.StructField("batch_no", T.IntegerType()),
    ]
)

# A raw listing as the jobs see it: specifications as a map.
RAW_LISTING = T.StructType(
    [
        f if f.name != "other_info" else T.StructField(
            "other_info", T.MapType(T.StringType(), T.StringType())
        )
        for f in STORED_LISTING.fields
        if f.name in RAW_LISTING_FIELDS
    ]
)

FRONTIER = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("ord", T.LongType())]
)

COMPARABLES = T.StructType(
    [
        T.StructField("province", T.StringType()),
        T.StructField("area_m2", T.DoubleType()),
        T.StructField("width_m", T.DoubleType()),
        T.StructField("length_m", T.DoubleType()),
        T.StructField("ord", T.LongType()),
    ]
)

DETAIL_PAGES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("search_url", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)
