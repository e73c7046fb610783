"""Properties that are advertised under several listing ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.operators.comparison import EARTH_RADIUS_M, distance_term, grid
from landlens.operators.current import has_coordinates
from landlens.operators.joins import checked_broadcast, materialized

#: Two listings of one property are at most so far apart, and differ by at most these shares of the larger.
MOST_METRES = 200.0
AREA_SHARE = 0.02
PRICE_SHARE = 0.10

OFFER = ["latitude", "longitude", "area_m2", "price"]


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as ``id`` and ``group_id``, from links ``a``, ``b``.

    Every id takes the smallest group among its neighbours', and the group that
    its own group has joined, until nothing changes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialized(both, "links")
    groups = materialized(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("group_id")), "groups")
    while True:
        of_neighbour = groups.select(F.col("id").alias("b"), F.col("group_id").alias("other"))
        near = both.join(of_neighbour, "b").groupBy(F.col("a").alias("id")).agg(F.min("other").alias("near"))
        of_group = groups.select(F.col("id").alias("group_id"), F.col("group_id").alias("joined"))
        joined = groups.join(of_group, "group_id").join(near, "id")
        smallest = F.least("group_id", "joined", "near")
        new = materialized(joined.select("id", smallest.alias("group_id"), (smallest < F.col("group_id")).alias("changed")), "groups")
        groups = new.select("id", "group_id")
        if new.filter("changed").isEmpty():
            return groups


def group_reposts(current: DataFrame) -> DataFrame:
    """Join the listings of one property to a group named after its smallest id.

    ``current`` has one row per listing (see ``current_listings``).  Two listings are
    linked if they are at most 200 m apart, their areas differ by at most 2% of
    the larger, and their prices by at most 10% or one of them is unknown.
    Listings linked directly or through others are a group; one without links,
    coordinates or area is a group of its own.  Gives ``id``, ``group_id`` and ``listings``, the
    group's size.

    Listings that agree in place, area and price are one offer, so a listing
    posted a thousand times does not meet its copies pair by pair.
    """
    listings = current.select("id", *OFFER)
    known = has_coordinates(F.col("latitude"), F.col("longitude")) & (F.col("area_m2") > 0)
    placed = materialized(listings.filter(known), "placed")
    offers = materialized(placed.groupBy(*OFFER).agg(F.min("id").alias("offer")), "offers")

    # Classes of areas so wide that areas within the share lie in the same or in neighbouring ones.
    area_class = F.floor(F.log("area_m2") / -math.log(1 - AREA_SHARE - 1e-9))
    reach, names = MOST_METRES / EARTH_RADIUS_M, ["x", "y", "z"]
    axes = dict(zip(names, grid(MOST_METRES)))
    asked = offers.withColumn("class", F.explode(F.sequence(area_class - 1, area_class + 1)))
    for name, (x, size) in axes.items():
        asked = asked.withColumn(name, F.explode(F.sequence(F.floor((x - reach) / size), F.floor((x + reach) / size))))
    cells = {name: F.floor(x / size) for name, (x, size) in axes.items()}
    offered = offers.select(
        *(c.alias(n) for n, c in cells.items()), area_class.alias("class"), *(F.col(c).alias(f"other_{c}") for c in [*OFFER, "offer"])
    )
    alike = lambda c, share: F.abs(F.col(c) - F.col(f"other_{c}")) <= share * F.greatest(c, f"other_{c}")
    term = distance_term(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    links = (
        asked.join(offered, [*names, "class"])
        .filter(F.col("offer") < F.col("other_offer"))
        .filter(alike("area_m2", AREA_SHARE) & F.coalesce(alike("price", PRICE_SHARE), F.lit(True)))
        .filter(term <= math.sin(reach / 2) ** 2)
        .select(F.col("offer").alias("a"), F.col("other_offer").alias("b"))
    )
    groups = linked_groups(links).withColumnRenamed("id", "offer")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"o.{c}")) for c in OFFER]
    of_offer = offers.join(groups, "offer", "left").withColumn("group_id", F.coalesce("group_id", "offer"))
    grouped = placed.alias("p").join(checked_broadcast(materialized(of_offer, "offer-groups")).alias("o"), same).select("id", "group_id")
    alone = listings.filter(~F.coalesce(known, F.lit(False))).select("id", F.col("id").alias("group_id"))
    grouped = materialized(grouped.unionByName(alone), "grouped")
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("listings")), "group_id").select("id", "group_id", "listings")
