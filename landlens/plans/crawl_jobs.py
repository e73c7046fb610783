"""Jobs over stored search pages, detail pages, the URL list and stored ids.

Jobs that write (URL list, listings store) write under the session's shared
checkpoint folder, in a fresh folder per run, and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.operators import crawl
from landlens.operators.pages import parse_detail_pages
from landlens.plans import crawl as plan
from landlens.schemas import STORED_LISTING
from landlens.sources import store as listing_store
from landlens.session import fresh_dir
from landlens.sources import frontier as frontier_io
from landlens.sources.listings import append_listings as append
from landlens.sources.listings import read_listings_path
from landlens.sources.tables import load


# SQL stating the expected result (DuckDB, tables as views under their names) of the jobs
# whose result plain SQL states exactly; tests compare the jobs with it.

# The stored URL list as it is.
STORED_URL_LIST_SQL = """
SELECT url, ord FROM frontier_urls
"""

# The first fetch batch: 3000 URLs by (ord, url).
FIRST_URL_BATCH_SQL = """
SELECT url, ord FROM frontier_urls ORDER BY ord, url LIMIT 3000
"""

# Listings whose id (one trailing ".0" removed) is not among the stored ids.
LISTINGS_NOT_STORED_SQL = """
WITH seen AS (
  SELECT DISTINCT CASE WHEN raw_id LIKE '%.0' THEN left(raw_id, length(raw_id) - 2)
                       ELSE raw_id END AS k
  FROM seen_ids WHERE raw_id IS NOT NULL
)
SELECT l.* FROM listings_raw l
WHERE l.id IS NULL
   OR (CASE WHEN l.id LIKE '%.0' THEN left(l.id, length(l.id) - 2) ELSE l.id END)
      NOT IN (SELECT k FROM seen)
"""

# Page URLs 1..N of each search, N its largest stored page number.
SEARCH_PAGE_URLS_SQL = """
WITH pages AS (
  SELECT search_url, unnest(generate_series(1, max(page_no))) AS n
  FROM search_pages GROUP BY search_url
)
SELECT search_url, CAST(n AS INTEGER) AS page_no,
       CASE WHEN n = 1 THEN search_url
            ELSE regexp_replace(search_url, '/+$', '') || '/p' || CAST(n AS VARCHAR) END AS url
FROM pages
"""


# --- search pages ----------------------------------------------------------------------


def search_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.search_page_urls(load(spark, tables_dir, "search_pages"))


def extract_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.extract_listing_links(load(spark, tables_dir, "search_pages"))


def pagination_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.pagination_cutoff(load(spark, tables_dir, "search_pages"))


def dedupe_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.dedupe_urls(load(spark, tables_dir, "search_pages"))


def build_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the URL list, store it (replacing any previous one), read it back."""
    path = fresh_dir(spark, "frontier")
    plan.build_and_store_frontier(load(spark, tables_dir, "search_pages"), path)
    from landlens.session import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], "url string, ord bigint")
    return frontier_io.read_url_frontier_path(spark, path)


# --- detail pages ----------------------------------------------------------------------


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = load(spark, tables_dir, "detail_pages")
    return parse_detail_pages(pages).where(F.col("has_container"))


def extract_listing_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(
        "url", "fetched_at", "id", "title", "short_address", "description"
    )


def extract_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("url", "fetched_at", "latitude", "longitude")


def extract_summary_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("url", "fetched_at", "main_info")


def extract_spec_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("url", "fetched_at", "other_info")


def extract_image_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("url", "fetched_at", "image_urls")


def extract_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("url", "fetched_at", "address_parts")


# --- URL list and stored ids ---------------------------------------------------------------


def read_url_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frontier_io.read_url_frontier(load(spark, tables_dir, "frontier_urls"))


def write_url_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the URL list over a previous one, then read the stored list back."""
    path = fresh_dir(spark, "frontier")
    urls = load(spark, tables_dir, "frontier_urls")
    # A previous list, so the write demonstrably replaces it.
    frontier_io.write_url_frontier(urls.limit(1).withColumn("ord", F.lit(-1).cast("bigint")), path)
    frontier_io.write_url_frontier(urls.where(F.lit(False)), path)
    frontier_io.write_url_frontier(urls, path)
    return frontier_io.read_url_frontier_path(spark, path)


def slice_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.slice_frontier(load(spark, tables_dir, "frontier_urls"), 0, plan.DEFAULT_BATCH)


def new_listings_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.new_listings_only(
        load(spark, tables_dir, "listings_raw"), load(spark, tables_dir, "seen_ids")
    )


def append_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the listing batch to an empty store (an empty batch first,
    which writes nothing) and read the store back."""
    path = fresh_dir(spark, "listings")
    batch = load(spark, tables_dir, "listings_raw")
    append(batch.where(F.lit(False)), path)
    append(batch, path)
    return read_listings_path(spark, path)


#: Pages fetched from this day on arrive as a stream.
FOLLOW_FROM = "2026-01-01"


# --- ingestion ---------------------------------------------------------------------------


def _ingest_inputs(spark: SparkSession, tables_dir: str):
    return (
        load(spark, tables_dir, "frontier_urls"),
        load(spark, tables_dir, "detail_pages"),
        load(spark, tables_dir, "seen_ids"),
    )


def ingest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fetch batch (first 3000 URLs) parsed, filtered and appended."""
    store = fresh_dir(spark, "listings")
    return plan.ingest(*_ingest_inputs(spark, tables_dir), store=store, batch_key="first")


def resume_ingest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An ingestion stopped after its first chunk, with a half-written chunk
    left behind, then started again twice; the store ends as after one run."""
    store = fresh_dir(spark, "listings")
    frontier, pages, seen = _ingest_inputs(spark, tables_dir)
    plan.ingest(frontier, pages, seen, store=store, batch_key="first", chunks=4, stop_after=1)
    _leave_partial_chunk(spark, store)
    plan.ingest(frontier, pages, seen, store=store, batch_key="first", chunks=4)
    return plan.ingest(frontier, pages, seen, store=store, batch_key="first", chunks=4)


def _leave_partial_chunk(spark: SparkSession, store: str) -> None:
    """What a stop during a chunk write leaves: rows that no manifest lists."""
    leftover = f"{store}/data/interrupted"
    spark.createDataFrame([], STORED_LISTING).write.mode("overwrite").parquet(leftover)


def crawl_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the URL list, then ingest its first batch."""
    frontier_path = fresh_dir(spark, "frontier")
    store = fresh_dir(spark, "listings")
    urls = plan.build_and_store_frontier(load(spark, tables_dir, "search_pages"), frontier_path)
    return plan.ingest(
        urls,
        load(spark, tables_dir, "detail_pages"),
        load(spark, tables_dir, "seen_ids"),
        store=store,
        batch_key="first",
    )


# --- continuous ingestion ---------------------------------------------------------------


def stream_build_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the search pages, keep the URL list current, return the final list."""
    from landlens.sources.tables import stream
    from landlens.streaming.crawl import run_frontier_stream

    state = fresh_dir(spark, "frontier-stream")
    frontier_path = f"{state}/frontier"
    query = run_frontier_stream(stream(spark, tables_dir, "search_pages"), state, frontier_path)
    query.awaitTermination()
    return frontier_io.read_url_frontier_path(spark, frontier_path)


def stream_ingest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the detail pages, append new listings, return the final listings."""
    from landlens.sources.tables import stream
    from landlens.streaming.crawl import ingested_listings, run_ingest_stream

    state = fresh_dir(spark, "ingest-stream")
    store = f"{state}/listings"
    query = run_ingest_stream(
        stream(spark, tables_dir, "detail_pages"),
        load(spark, tables_dir, "frontier_urls"),
        load(spark, tables_dir, "seen_ids"),
        store=store,
        checkpoint=f"{state}/checkpoint",
    )
    query.awaitTermination()
    return ingested_listings(spark, store)


def continue_ingest_as_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest past pages as one batch, follow later ones as a stream into the same store, and read it."""
    from landlens.sources.tables import stream
    from landlens.streaming.crawl import follow_into_store, stored_listings

    state = fresh_dir(spark, "followed-ingest")
    store = f"{state}/listings"
    frontier, pages, seen = _ingest_inputs(spark, tables_dir)
    later = F.col("fetched_at") >= F.lit(FOLLOW_FROM).cast("timestamp_ntz")
    plan.ingest(frontier, pages.where(~later), seen, store=store, batch_key="past", count=None)
    arriving = stream(spark, tables_dir, "detail_pages").where(later)
    for _ in range(2):  # the second start finds nothing left to add
        follow_into_store(arriving, frontier, seen, store, f"{state}/checkpoint").awaitTermination()
    return stored_listings(spark, store)


def crawl_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the stored URL list, then the one built from search pages, into one store; ``round`` tells them apart."""
    store = fresh_dir(spark, "listings")
    frontier, pages, seen = _ingest_inputs(spark, tables_dir)
    lists = [frontier, crawl.build_frontier(load(spark, tables_dir, "search_pages"))]
    for nth, urls in enumerate(lists, 1):
        # Stopped after its first chunk, then started again, each round ends as if it had run once.
        for stop_after in (1, None):
            plan.ingest(urls, pages, seen, store, f"round-{nth}", count=None, chunks=4, batch_no=nth, stop_after=stop_after)
    stored = listing_store.read_store(spark, store, STORED_LISTING)
    return plan.from_stored(stored, "batch_no").withColumnRenamed("batch_no", "round")


def pending_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing URLs without a usable page so far."""
    pages = parse_detail_pages(load(spark, tables_dir, "detail_pages")).select("url", "fetched_at", "has_container")
    return crawl.pending_fetches(load(spark, tables_dir, "frontier_urls"), pages)
