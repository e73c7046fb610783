"""Median prices by area and month, exact also where a group is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landlens.operators.joins import checked_broadcast, materialized

#: Intervals into which each round divides what is left of a group's range of values.
INTERVALS = 1000

#: Rounds; after three, an interval is a billionth of the group's range.
ROUNDS = 3


def exact_medians(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """The number of values and the exact median of each group; the mean of the middle two if even in number.

    No group is sorted or gathered as a whole.  Equal values are counted first.
    Each round then counts the values in equal intervals of a group's range and
    keeps the interval that holds the wanted rank, until few distinct values are
    left to put in order.  Null values are left out; groups may hold NULLs.
    """
    counted = materialized(
        values.filter(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("value")).agg(F.count("*").alias("times")),
        "value-counts",
    )
    whole = counted.groupBy(*group).agg(F.sum("times").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    whole = materialized(whole, "groups")
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"g.{c}")) for c in group]

    # Two ranks are wanted where the number is even; rank counts from 1 within what is left.
    ranks = F.array_distinct(F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1))
    wanted = whole.select(*group, "low", "high", F.explode(ranks).alias("rank")).withColumn("nth", F.col("rank"))
    by_rank = [*group, "nth"]
    for _ in range(ROUNDS):
        inside = F.col("value").between(F.col("low"), F.col("high"))
        interval = F.when(F.col("high") > F.col("low"), F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * INTERVALS))
        left = counted.alias("v").join(checked_broadcast(wanted).alias("g"), same).filter(inside)
        left = left.select(*(f"v.{c}" for c in group), "value", "times", "nth", "rank", F.coalesce(interval, F.lit(0)).alias("interval"))
        sums = left.groupBy(*by_rank, "rank", "interval").agg(F.sum("times").alias("times"), F.min("value").alias("low"), F.max("value").alias("high"))
        upto = F.sum("times").over(Window.partitionBy(*by_rank).orderBy("interval"))
        before = F.col("upto") - F.col("times")
        holding = sums.withColumn("upto", upto).filter((F.col("rank") <= F.col("upto")) & (F.col("rank") > before))
        wanted = materialized(holding.select(*by_rank, "low", "high", (F.col("rank") - before).alias("rank")), "median-intervals")
    left = counted.alias("v").join(checked_broadcast(wanted).alias("g"), same).filter(F.col("value").between(F.col("low"), F.col("high")))
    left = left.select(*(f"v.{c}" for c in group), "value", "times", "nth", "rank")
    upto = F.sum("times").over(Window.partitionBy(*by_rank).orderBy("value"))
    middle = left.withColumn("upto", upto).filter((F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("times")))
    medians = middle.groupBy(*group).agg(F.avg("value").alias("median"))
    return (
        whole.alias("v")
        .join(medians.alias("g"), same)
        .select(*(f"v.{c}" for c in group), F.col("n"), F.col("median"))
    )


LEVELS = ["level", "province", "district"]


def price_trends(listings: DataFrame) -> DataFrame:
    """Monthly median price per m² of the country, each province and each district.

    ``listings`` has one row per listing with ``price``, ``area_m2``, ``posted_date`` and official
    ``province`` and ``district``.  Listings count if they have a price, an area above 0 and
    a posting date that exists, written dd/mm/yyyy.  Without a province they count
    for the country only, without a district not at that level.  Gives ``level``,
    ``province``, ``district``, ``month`` (its first day), ``listings``, ``median_price_m2`` and
    ``change``, the relative change from the calendar month before, if that has a row.
    """
    day = F.when(F.col("posted_date").rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date("posted_date", "dd/MM/yyyy"))
    none = F.lit(None).cast("string")
    area = lambda level, province, district: F.struct(F.lit(level).alias("level"), province.alias("province"), district.alias("district"))
    province, district = F.col("province"), F.col("district")
    areas = F.array(
        area("country", none, none),
        F.when(province.isNotNull(), area("province", province, none)),
        F.when(province.isNotNull() & district.isNotNull(), area("district", province, district)),
    )
    counted = (
        listings.filter("price is not null and area_m2 > 0")
        .select(day.alias("day"), (F.col("price") / F.col("area_m2")).alias("price_m2"), F.explode(F.array_compact(areas)).alias("area"))
        .filter("day is not null")
        .select("area.*", F.trunc("day", "month").alias("month"), "price_m2")
    )
    medians = exact_medians(counted, [*LEVELS, "month"], "price_m2")
    months = Window.partitionBy(*LEVELS).orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    return medians.select(
        *LEVELS,
        "month",
        F.col("n").alias("listings"),
        F.col("median").alias("median_price_m2"),
        F.when(follows, F.try_divide(F.col("median"), F.lag("median").over(months)) - 1).alias("change"),
    )
