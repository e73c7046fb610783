"""Appraisal by comparison with the nearest listings of similar size.

The spatial index is a grid of cubes around the globe, keyed together with a
class of plot sizes.  A search looks at the few cells within a small radius; only
listings that don't find enough comparables there go on to the next, wider ring
with its coarser grid.  What lies within a searched radius is complete, so enough
comparables within it are proven to be the nearest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landlens.operators.current import has_coordinates
from landlens.operators.joins import checked_broadcast, materialized

EARTH_RADIUS_M = 6_371_000.0

#: Search radii in metres.  Each ring has about 25 times the area of the one before;
#: the last search covers the globe.
RADII_M = [100.0, 500.0, 2_500.0, 12_500.0, 62_500.0, 312_500.0, None]

#: A comparable's plot is at most so many times as large or as small.
SIZE_FACTOR = 2.0

SITE = ["latitude", "longitude", "area_m2"]


def distance_term(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """The squared sine of half the angle between two places, which grows with their great-circle distance."""
    half = lambda a, b: F.sin(F.radians(a - b) / 2)
    across = half(longitude, other_longitude)
    along = half(latitude, other_latitude)
    return along * along + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * across * across


def grid(radius: float | None) -> list[tuple[Column, float]]:
    """Coordinates on the unit globe with the cell size in which a search of ``radius`` touches two cells at most."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    size = 2 * radius / EARTH_RADIUS_M if radius else 4.0
    return [(x, size) for x in (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))]


def _size_class(area: Column) -> Column:
    return F.floor(F.log2(area) / F.log2(F.lit(SIZE_FACTOR)))


def nearest_comparables(sites: DataFrame, comparables: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest comparables of each site, nearest first, ties to the smaller id.

    ``sites`` holds distinct places and plot sizes (``latitude``, ``longitude``, ``area_m2``);
    ``comparables`` has these, ``id`` and ``price_m2``.  Gives the site and ``nearest``, an
    array of (term, id, price_m2); it is shorter where the table holds fewer
    comparables, and sites without any have no row.
    """
    # Many listings may share one place, such as a district's centre, and a size.
    # Only the first k ids of each can be among the nearest, so the rest need not travel.
    first = Window.partitionBy(*SITE).orderBy("id")
    comparables = materialized(
        comparables.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= k).select(*SITE, "id", "price_m2"),
        "comparables",
    )
    waiting, found = materialized(sites.select(*SITE), "sites"), []
    for radius in RADII_M:
        near = materialized(_within(waiting, comparables, radius, k), "nearest")
        enough = near.filter(F.size("nearest") >= k) if radius else near
        found.append(enough)
        if radius:
            waiting = materialized(waiting.join(enough.select(*SITE), SITE, "left_anti"), "sites")
            if waiting.isEmpty():
                break
    return reduce(DataFrame.unionByName, found)


def _within(sites: DataFrame, comparables: DataFrame, radius: float | None, k: int) -> DataFrame:
    """Up to ``k`` nearest comparables within ``radius`` of each site."""
    axes = grid(radius)
    reach = radius / EARTH_RADIUS_M if radius else 0.0
    names = ["x", "y", "z"]
    cells = {n: F.floor(x / size) for n, (x, size) in zip(names, axes)} if radius else {n: F.lit(0) for n in names}
    asked = sites
    if radius:
        for name, (x, size) in zip(names, axes):
            asked = asked.withColumn(name, F.explode(F.sequence(F.floor((x - reach) / size), F.floor((x + reach) / size))))
    else:
        asked = asked.withColumns(cells)
    # The slack covers rounding in the logarithm.
    smallest, largest = F.col("area_m2") / SIZE_FACTOR * (1 - 1e-9), F.col("area_m2") * SIZE_FACTOR * (1 + 1e-9)
    asked = asked.withColumn("size_class", F.explode(F.sequence(_size_class(smallest), _size_class(largest))))
    offered = comparables.select(
        *(c.cast("long").alias(n) for n, c in cells.items()),
        _size_class(F.col("area_m2")).alias("size_class"),
        *(F.col(c).alias(f"other_{c}") for c in SITE),
        "id",
        "price_m2",
    )
    term = distance_term(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    similar = F.col("other_area_m2").between(F.col("area_m2") / SIZE_FACTOR, F.col("area_m2") * SIZE_FACTOR)
    pairs = (
        # Later rings have few sites left; then the comparables need no shuffle.
        offered.join(checked_broadcast(asked), [*names, "size_class"])
        .filter(similar)
        .select(*SITE, term.alias("term"), "id", "price_m2")
    )
    if radius:
        # The chord is a little shorter than the arc, and the slack covers rounding.
        pairs = pairs.filter(F.col("term") <= (reach / 2) ** 2 * (1 - 1e-9))
    nearest = Window.partitionBy(*SITE).orderBy("term", "id")
    best = pairs.withColumn("nth", F.row_number().over(nearest)).filter(F.col("nth") <= k)
    return best.groupBy(*SITE).agg(F.array_sort(F.collect_list(F.struct("term", "id", "price_m2"))).alias("nearest"))


def median(values: Column) -> Column:
    """The median of an array of numbers, the mean of the middle two if even in number; NULL if empty."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
    return F.when(n > 0, middle)


def appraise(current: DataFrame, k: int = 5) -> DataFrame:
    """Value each listing at its area times the median price per m² of its ``k`` nearest comparables.

    ``current`` has one row per listing (see ``current_listings``).  Listings without
    coordinates or area give no row.  Comparables are other listings with
    coordinates and a price whose area is between half and twice as large; a
    listing's own price has no effect.  Gives ``id``, ``area_m2``, ``price``, ``comparable_ids``
    (nearest first, empty if there are none) and ``estimated_price``, then NULL.
    """
    located = materialized(
        current.filter(has_coordinates(F.col("latitude"), F.col("longitude")) & (F.col("area_m2") > 0)).select("id", "price", *SITE),
        "located",
    )
    priced = located.filter("price is not null").select("id", *SITE, (F.col("price") / F.col("area_m2")).alias("price_m2"))
    # One more than needed, as a listing may find itself.
    nearest = materialized(nearest_comparables(located.select(*SITE).distinct(), priced, k + 1), "comparables-found")
    others = F.slice(F.filter(F.coalesce("nearest", F.array()), lambda c: c["id"] != F.col("id")), 1, k)
    return (
        located.join(checked_broadcast(nearest), SITE, "left")
        .withColumn("others", others)
        .select(
            "id",
            "area_m2",
            "price",
            F.col("others.id").alias("comparable_ids"),
            (F.col("area_m2") * median(F.col("others.price_m2"))).alias("estimated_price"),
        )
    )
