"""The state in which each listing was seen last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.operators import attributes as attr
from landlens.operators.crawl import normalize_id


def current_listings(listings: DataFrame, **facts: Column) -> DataFrame:
    """One row per listing id (without one trailing ".0"): that of its latest scrape.

    Rows without an id are left out.  Of several rows of one scrape the one of the
    latest load batch counts, then the greatest price, area, latitude, longitude
    and ``facts``, in this order, NULL lowest.  Gives ``id``, ``scraped_at``, ``batch_no``, ``price``,
    ``area_m2``, the coordinates and ``facts``, columns worked out from ``listings``.  The
    greatest row is found by a partial aggregate, so an id scraped very often
    does not meet in one task.
    """
    columns = {
        "scraped_at": F.col("scraped_at"),
        "batch_no": F.col("batch_no"),
        "price": attr.price(listings),
        "area_m2": attr.area_m2(listings),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
    } | facts
    rows = listings.select(normalize_id(F.col("id")).alias("id"), F.struct(*(c.alias(n) for n, c in columns.items())).alias("row"))
    return rows.filter("id is not null").groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")


def has_coordinates(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are known numbers; 0, 0 stands for an unknown place."""
    known = latitude.isNotNull() & longitude.isNotNull() & ~F.isnan(latitude) & ~F.isnan(longitude)
    return F.coalesce(known & ~((latitude == 0) & (longitude == 0)), F.lit(False))
