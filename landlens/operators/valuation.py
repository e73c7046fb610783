"""Location tier, business advantage and land price per square metre.

The land price of a listing is what remains of its estimated transaction
price once the depreciated building is taken off, per m² of land.  All
three are plain column arithmetic over one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landlens.functions.numbers import round2

# Location tiers: VT1 fronts the main road; deeper plots are ranked by the
# width of their access lane (metres).
TIER_WIDE_LANE = 3.5
TIER_NARROW_LANE = 2.0


def location_tier(road_distance_m: Column, lane_width_m: Column) -> Column:
    """VT1 on the main road; else VT2, VT3 or VT4 by lane width; NULL when
    a needed input is missing."""
    return (
        F.when(road_distance_m.isNull(), F.lit(None))
        .when(road_distance_m == 0, F.lit("VT1"))
        .when(lane_width_m.isNull(), F.lit(None))
        .when(lane_width_m >= TIER_WIDE_LANE, F.lit("VT2"))
        .when(lane_width_m >= TIER_NARROW_LANE, F.lit("VT3"))
        .otherwise(F.lit("VT4"))
    )


ADVANTAGE_GOOD = "Tốt"
ADVANTAGE_FAIR = "Khá"
ADVANTAGE_AVERAGE = "Trung bình"
ADVANTAGE_POOR = "Kém"
# An urban district ("quận") is worth more for business than a rural one.
URBAN_DISTRICT_WORD = "quận"


def business_advantage(tier: Column, district: Column) -> Column:
    """Business advantage from the location tier and whether the district is urban."""
    urban = F.lower(district).contains(URBAN_DISTRICT_WORD)
    known = tier.isNotNull() & district.isNotNull()
    return (
        F.when(~known, F.lit(ADVANTAGE_POOR))
        .when(tier.isin("VT1", "VT2") & urban, F.lit(ADVANTAGE_GOOD))
        .when(tier == "VT1", F.lit(ADVANTAGE_FAIR))
        .when(tier.isin("VT2", "VT3"), F.lit(ADVANTAGE_AVERAGE))
        .otherwise(F.lit(ADVANTAGE_POOR))
    )


def land_unit_price(estimated_price: Column, area_m2: Column, build_cost_m2: Column,
                    remaining_quality: Column, floor_area_m2: Column) -> Column:
    """(estimated price − building value) / land area, rounded to 2 places.

    The building value is cost per m² × floor area × remaining quality.
    NULL when an input is missing, the area is not positive, the floor area
    is negative, or the building is worth at least the estimated price.
    """
    building = build_cost_m2 * floor_area_m2 * remaining_quality
    inputs = [estimated_price, area_m2, build_cost_m2, remaining_quality, floor_area_m2]
    complete = F.lit(True)
    for c in inputs:
        complete = complete & c.isNotNull() & ~F.isnan(c.cast("double"))
    valid = complete & (area_m2 > 0) & (floor_area_m2 >= 0) & (building < estimated_price)
    return F.when(valid, round2((estimated_price - building) / area_m2))
