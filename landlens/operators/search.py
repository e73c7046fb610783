"""Free-text search of listings by relevance, through a stored index of their words.

Each batch of listings adds a segment of its own: the listings with their texts, and
how often each word occurs in which text.  Nothing stored before is rewritten.  A
search reads the postings of its words only and counts those of each listing's
latest text, so a listing scraped again is found by its new text alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.operators.address import nfc
from landlens.operators.current import current_listings
from landlens.operators.joins import checked_broadcast, materialized
from landlens.session import ship_package
from landlens.sources.snapshots import ChangedMeanwhile, Snapshots

#: ``seen`` orders the states of a listing; ``text_id`` is a hash of the text and ``words`` its length.
LISTINGS = (
    "id string, seen struct<scraped_at timestamp_ntz, batch_no int, price double, area_m2 double, latitude double, longitude double>, "
    "title string, description string, text_id long, words int"
)
POSTINGS = "word string, id string, text_id long, occurrences long"

#: How much repeated occurrences of a word add, and how much long texts count less.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

_SEEN = ["scraped_at", "batch_no", "price", "area_m2", "latitude", "longitude"]


def words(text: Column) -> Column:
    """The words of a text in lower case: its longest runs of letters and decimal digits."""
    return F.regexp_extract_all(F.lower(nfc(text)), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def _text() -> Column:
    return F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))


def add_to_index(spark: SparkSession, path: str, listings: DataFrame) -> None:
    """Add a batch of raw listings to the search index stored at ``path``.

    What a search finds depends only on the set of rows given so far: batches may come
    late, twice or in another order.  A stop midway leaves the old index.  Rows
    without an id are left out.
    """
    ship_package(spark)
    index, segment = Snapshots(spark, path), uuid.uuid4().hex
    folders = {f"{kind}-{segment}": index.new_folder() for kind in ("listings", "postings")}
    listings_folder, postings_folder = (f"{index.path}/{folder}" for folder in folders.values())
    batch = current_listings(listings, title=F.col("title"), description=F.col("description"))
    seen = F.struct(*_SEEN).cast(LISTINGS[LISTINGS.index("struct") : LISTINGS.index(">") + 1])
    batch.select(
        "id", seen.alias("seen"), "title", "description", F.xxhash64("title", "description").alias("text_id"), F.size(words(_text())).alias("words")
    ).write.parquet(listings_folder)
    stored = spark.read.schema(LISTINGS).parquet(listings_folder)
    occurrences = stored.select(F.explode(words(_text())).alias("word"), "id", "text_id").groupBy("word", "id", "text_id")
    # In the order of words, so that a search skips most of each file.
    occurrences.agg(F.count("*").alias("occurrences")).sortWithinPartitions("word").write.parquet(postings_folder)
    while True:
        try:
            index.commit(folders)
            return
        except ChangedMeanwhile:
            index = Snapshots(spark, path)  # segments do not touch each other


def _latest_texts(listings: DataFrame) -> DataFrame:
    """The text that counts for each listing: ``id``, ``text_id`` and ``words``."""
    of_greatest = F.max(F.struct("seen", "text_id", "words")).alias("one")
    of_least = F.max(F.struct("seen", F.bitwise_not("text_id").alias("inverse"))).alias("other")
    latest = materialized(listings.groupBy("id").agg(of_greatest, of_least), "latest-texts")
    settled = F.col("one.text_id") == F.bitwise_not(F.col("other.inverse"))
    # Only where states with different texts tie are the texts themselves read.
    tied = listings.join(checked_broadcast(latest.filter(~settled).select("id")), "id", "left_semi")
    greatest = F.max(F.struct("seen", "title", "description", "text_id", "words")).alias("one")
    rows = latest.filter(settled).select("id", "one.text_id", "one.words")
    return rows.unionByName(tied.groupBy("id").agg(greatest).select("id", "one.text_id", "one.words"))


def search(spark: SparkSession, path: str, searches: list[str], most: int = 20) -> DataFrame:
    """The listings most relevant to each search, from the index at ``path``.

    Relevance is BM25: rare words count more, repeated ones less each time, and long texts less.
    Gives ``search``, ``rank`` (from 1), ``id`` and ``score``, rounded to 6 decimals; ties go to
    the smaller id.  Listings without any of the words are left out, and a search
    without words or an empty index finds nothing.
    """
    ship_package(spark)
    index = Snapshots(spark, path)
    part = lambda kind, schema: index.read(schema, [name for name in index.parts if name.startswith(kind)])
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word")).collect()
    latest = materialized(_latest_texts(part("listings", LISTINGS)), "searched-listings")
    total = latest.agg(F.count("*").alias("listings"), F.avg("words").alias("words")).first()
    found = part("postings", POSTINGS).filter(F.col("word").isin(sorted({row.word for row in asked})))
    # A batch that was added twice has its postings twice.
    found = found.groupBy("id", "text_id", "word").agg(F.max("occurrences").alias("f")).join(latest, ["id", "text_id"])
    found = materialized(found, "postings-found")
    # As many rows as the searches have words.
    rarity = F.log(1 + (total.listings - F.col("n") + 0.5) / (F.col("n") + 0.5))
    terms = spark.createDataFrame(asked, "search string, word string").join(found.groupBy("word").agg(F.count("*").alias("n")), "word")
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("words") / F.lit(total.words)
    weight = F.col("rarity") * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * length)
    scored = (
        found.join(F.broadcast(terms.select("search", "word", rarity.alias("rarity"))), "word")
        .groupBy("search", "id")
        .agg(F.round(F.sum(weight), 6).alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id")).alias("rank")
    return scored.select("search", rank, "id", "score").filter(F.col("rank") <= most)
