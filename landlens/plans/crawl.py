"""Crawl plans: stored search pages to a URL list, stored detail pages to
new raw listings appended to the listings store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.functions.nested import spec_map
from landlens.operators import crawl
from landlens.operators.joins import checked_broadcast, materialized
from landlens.operators.pages import parse_detail_pages
from landlens.schemas import RAW_LISTING_FIELDS, STORED_LISTING
from landlens.sources import store as listing_store
from landlens.sources.frontier import write_url_frontier

# Default size of one fetch batch, as a slice of the URL list.
DEFAULT_BATCH = 3000


def listing_records(parsed_pages: DataFrame) -> DataFrame:
    """Raw listings (plus fetched_at) of parsed pages that hold a listing."""
    return parsed_pages.where(F.col("has_container")).select(*RAW_LISTING_FIELDS, "fetched_at")


def new_listing_records(frontier: DataFrame, detail_pages: DataFrame, seen_ids: DataFrame,
                        start: int = 0, count: int | None = DEFAULT_BATCH) -> DataFrame:
    """Parse the detail pages of one slice of the URL list; drop stored ids.

    The slice (at most ``count`` URLs) selects pages by a semi join before
    any HTML is parsed, so only the batch's pages reach Python.
    """
    urls = checked_broadcast(crawl.slice_frontier(frontier, start, count).select("url").distinct())
    pages = detail_pages.join(urls, "url", "left_semi")
    return crawl.new_listings_only(listing_records(parse_detail_pages(pages)), seen_ids)


def to_stored(records: DataFrame, batch_no: int | None = None) -> DataFrame:
    """Records in the stored listing layout (specs as an entry list)."""
    return records.select(
        *[
            F.map_entries("other_info").alias("other_info") if c == "other_info" else F.col(c)
            for c in RAW_LISTING_FIELDS
        ],
        F.col("fetched_at").alias("scraped_at"),
        F.lit(batch_no).cast("int").alias("batch_no"),
    )


def from_stored(stored: DataFrame, *more: str) -> DataFrame:
    """Stored listings as raw listings (specs as a map), with ``more`` stored columns."""
    return stored.select(
        *[spec_map(F.col(c)).alias(c) if c == "other_info" else F.col(c) for c in RAW_LISTING_FIELDS], *more
    )


def ingest(frontier: DataFrame, detail_pages: DataFrame, seen_ids: DataFrame, store: str,
           batch_key: str, start: int = 0, count: int | None = DEFAULT_BATCH, chunks: int = 1,
           batch_no: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Append one batch of new listings to ``store`` exactly once.

    The batch is split into ``chunks`` by a hash of the page URL, and each
    chunk is committed atomically (see ``landlens.sources.store``).
    ``batch_key`` names the batch: running it again with the same name
    finishes a stopped run and appends nothing that is already there, so
    every new batch needs a name of its own.  Listings that other batches
    have stored count as seen, like those of ``seen_ids``.  ``stop_after`` commits at
    most that many chunks and returns, as a stop would.  Returns the raw
    listings of the batch committed so far.
    """
    spark = frontier.sparkSession
    others = listing_store.read_store(spark, store, STORED_LISTING, except_batch=batch_key)
    seen = seen_ids.select("raw_id").unionByName(others.select(F.col("id").alias("raw_id")))
    records = materialized(
        to_stored(new_listing_records(frontier, detail_pages, seen, start, count), batch_no)
        .withColumn("_chunk", F.pmod(F.xxhash64("url"), F.lit(chunks)))
    )
    if not records.isEmpty():
        done = 0
        for chunk in range(chunks):
            if stop_after is not None and done >= stop_after:
                break
            rows = records.where(F.col("_chunk") == chunk).drop("_chunk")
            done += listing_store.commit_chunk(rows, store, batch_key, chunk)
    return from_stored(listing_store.read_store(spark, store, STORED_LISTING, batch_key))


def build_and_store_frontier(search_pages: DataFrame, frontier_path: str) -> DataFrame:
    """Build the URL list and replace the stored one (unless it is empty)."""
    urls = materialized(crawl.build_frontier(search_pages))
    write_url_frontier(urls, frontier_path)
    return urls
