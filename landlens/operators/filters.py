"""Row filters and de-duplication of raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.functions.patterns import IU, W
from landlens.schemas import RAW_LISTING_FIELDS

# An offer of several houses: "bán", up to three tokens, a count of 2-9 or
# of two or more digits, an optional token, then "nhà".
MULTI_HOUSE = IU + r"bán\s*(?:\S+\s+){0,3}?(?:[2-9]|\d{2,})\s+\S*\s*nhà"
# A title offering a row of houses.
ROW_OF_HOUSES = "bán dãy nhà"
# A land offer phrased as selling lots: "bán", one word, then "lô" or "mảnh".
MULTI_LOT = IU + rf"bán\s+{W}+\s+(?:lô|mảnh)"


def _matches(col, pattern: str):
    return F.coalesce(col.rlike(pattern), F.lit(False))


def drop_textless(listings: DataFrame) -> DataFrame:
    """Keep listings with both a title and a description (blank counts)."""
    return listings.where(F.col("title").isNotNull() & F.col("description").isNotNull())


def single_house(title, desc):
    """True unless the title or description offers several houses."""
    several = (
        _matches(title, MULTI_HOUSE)
        | _matches(desc, MULTI_HOUSE)
        | _matches(title, "(?iu)" + ROW_OF_HOUSES)
    )
    return ~several


def drop_multi_house(listings: DataFrame) -> DataFrame:
    """Drop offers that sell several houses at once."""
    return listings.where(single_house(F.col("title"), F.col("description")))


def drop_multi_lot(listings: DataFrame) -> DataFrame:
    """Drop land offers phrased as selling lots ("bán 3 lô", "bán gấp lô")."""
    lots = _matches(F.col("title"), MULTI_LOT) | _matches(F.col("description"), MULTI_LOT)
    return listings.where(~lots)


def dedupe_listings(listings: DataFrame) -> DataFrame:
    """One row per distinct combination of the eleven raw-listing fields.

    Arrays and entry lists compare element by element in order, NULL equal
    to NULL.  The aggregation keeps partial (map-side) de-duplication, so a
    row repeated many times is collapsed before the shuffle.
    """
    return listings.select(*RAW_LISTING_FIELDS).dropDuplicates(RAW_LISTING_FIELDS)
