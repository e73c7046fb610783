"""The history of asking prices, kept in a stored table that takes load batches in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.operators import attributes as attr
from landlens.operators.crawl import normalize_id
from landlens.operators.joins import materialized
from landlens.sources.snapshots import Snapshots

#: What is stored: the price that each scrape of a listing showed.
SCRAPES = "id string, scraped_at timestamp_ntz, batch_no int, price double"

#: Parts of the stored table, by a hash of the id.  A batch rewrites only the parts it touches.
PARTS = 64

_PART = "part"


def _counting(scrapes: DataFrame) -> DataFrame:
    """One row per listing and scrape: that of the latest batch, then the highest price, NULL lowest."""
    best = F.max(F.struct("batch_no", "price")).alias("best")
    return scrapes.groupBy("id", "scraped_at").agg(best).select("id", "scraped_at", "best.*")


def add_to_history(spark: SparkSession, path: str, listings: DataFrame) -> None:
    """Merge a batch of raw listings into the price history stored at ``path``.

    The stored table depends only on the set of rows it was given: batches may
    come late, twice, or in another order.  A stop midway leaves the old state.
    Rows without an id are left out; an empty batch changes nothing.
    """
    part = F.format_string("part-%04d", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    batch = materialized(
        _counting(
            listings.select(
                normalize_id(F.col("id")).alias("id"),
                F.col("scraped_at").cast("timestamp_ntz").alias("scraped_at"),
                F.col("batch_no").cast("int").alias("batch_no"),
                attr.price(listings).alias("price"),
            ).filter("id is not null")
        ).withColumn(_PART, part),
        "price-batch",
    )
    changed = sorted(row.part for row in batch.select(_PART).distinct().collect())  # at most PARTS rows
    if not changed:
        return
    stored = Snapshots(spark, path)
    old = stored.read(SCRAPES, changed).withColumn(_PART, part)
    merged = _counting(old.unionByName(batch)).withColumn(_PART, part)
    folder = stored.new_folder()
    merged.repartition(_PART).write.partitionBy(_PART).parquet(f"{stored.path}/{folder}")
    stored.commit({name: f"{folder}/{_PART}={name}" for name in changed})


def price_history(spark: SparkSession, path: str) -> DataFrame:
    """The versions of each listing's price from the history stored at ``path``.

    Scrapes that follow each other with one price (or none) are a version, valid
    from its first scrape until the next version's.  Gives ``id``, ``version`` (from 1),
    ``price``, ``valid_from``, ``valid_to`` (NULL for the latest) and ``change``, the relative
    change from the version before.
    """
    order = Window.partitionBy("id").orderBy("scraped_at")
    before = F.lag(F.struct("price")).over(order)
    versions = (
        Snapshots(spark, path)
        .read(SCRAPES)
        .withColumn("before", before)
        .filter(F.col("before").isNull() | ~F.col("price").eqNullSafe(F.col("before.price")))
    )
    return versions.select(
        "id",
        F.row_number().over(order).alias("version"),
        "price",
        F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(order).alias("valid_to"),
        (F.try_divide(F.col("price"), F.lag("price").over(order)) - 1).alias("change"),
    )
