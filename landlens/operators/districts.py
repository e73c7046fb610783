"""Where the listings of each district lie, kept as small summaries, and listings that lie elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.operators.joins import checked_broadcast
from landlens.sources.snapshots import Snapshots

#: Size of a sketch; ranks are off by about a thousandth, and exact in districts with fewer listings.
SKETCH_SIZE = 4096

#: A listing is misplaced beyond so many quartile distances from the quartiles.
MOST_QUARTILE_DISTANCES = 3

SUMMARIES = "province string, district string, latitudes binary, longitudes binary"

_AREA = ["province", "district"]


def add_to_summaries(spark: SparkSession, path: str, listings: DataFrame) -> None:
    """Add listings to the districts' coordinate summaries stored at ``path``, without reading earlier listings.

    ``listings`` has official ``province`` and ``district`` and the coordinates, all known; each
    listing should be added once.  A stop midway leaves the old summaries.
    """
    sketch = lambda column: F.kll_sketch_agg_double(column, F.lit(SKETCH_SIZE))
    new = listings.groupBy(*_AREA).agg(sketch("latitude").alias("latitudes"), sketch("longitude").alias("longitudes"))
    stored = Snapshots(spark, path)
    merge = lambda column: F.kll_merge_agg_double(column).alias(column)
    merged = stored.read(SUMMARIES).unionByName(new).groupBy(*_AREA).agg(merge("latitudes"), merge("longitudes"))
    folder = stored.new_folder()
    merged.write.parquet(f"{stored.path}/{folder}")
    stored.commit({"summaries": folder})


def find_misplaced(spark: SparkSession, path: str, listings: DataFrame) -> DataFrame:
    """Judge listings by the quartiles of their district's summary stored at ``path``.

    Adds ``lat_q1``, ``lat_q3``, ``lon_q1``, ``lon_q3`` and ``misplaced``: whether the latitude or longitude lies
    more than three quartile distances outside the quartiles.
    """
    quartile = lambda sketch, q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
    summaries = Snapshots(spark, path).read(SUMMARIES).select(
        *_AREA,
        *(
            quartile(sketch, q).alias(f"{axis}_{name}")
            for axis, sketch in (("lat", "latitudes"), ("lon", "longitudes"))
            for name, q in (("q1", 0.25), ("q3", 0.75))
        ),
    )

    def outside(column: str, axis: str):
        low, high = F.col(f"{axis}_q1"), F.col(f"{axis}_q3")
        slack = MOST_QUARTILE_DISTANCES * (high - low)
        return (F.col(column) < low - slack) | (F.col(column) > high + slack)

    judged = listings.join(checked_broadcast(summaries), _AREA)
    return judged.withColumn("misplaced", outside("latitude", "lat") | outside("longitude", "lon"))
