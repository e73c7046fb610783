"""Continuous crawl bookkeeping with Structured Streaming.

Both jobs read stored pages as a file stream.  The URL-list job processes
each micro-batch in ``foreachBatch`` and writes its parsed pages to a
folder named by the batch id, replacing that folder, so a restart from the
checkpoint replays an unfinished batch into the same folder and no row is
written twice.  The ingestion job keeps per-id state and appends through a
file sink.  Parsing HTML, the costly step, runs once per arriving page.

* ``run_frontier_stream`` keeps the parsed search pages (links and an HTML
  digest next to the HTML) and, after every micro-batch, rebuilds and
  replaces the stored URL list from their compact columns.  The
  stop page of a search can move when a late page arrives, so the list is
  derived from all parsed pages, never patched; it does not depend on the
  order or batching of arrivals.
* ``run_ingest_stream`` appends the new listings of each micro-batch to a
  Parquet file sink.  A listing whose id was stored before the stream
  started is skipped, and so is one whose id the stream already appended
  from an earlier fetch: the earliest fetch per id lives in Spark's state
  store (``applyInPandasWithState``), not in a re-read of the store.  When a
  page fetched earlier arrives late, its record is appended too and
  ``ingested_listings`` keeps, per id, the records of the earliest fetch,
  so the final table does not depend on arrival order either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landlens.operators import crawl
from landlens.operators.joins import checked_broadcast
from landlens.operators.pages import parse_detail_pages, parse_search_pages_with_html
from landlens.plans.crawl import from_stored, listing_records, to_stored
from landlens.schemas import RAW_LISTING_FIELDS, STORED_LISTING
from landlens.session import path_exists
from landlens.sources import store as listing_store
from landlens.sources.frontier import write_url_frontier

_BATCH_DIR = "batch_id"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_BATCH_DIR}={batch_id:012d}"


def _stored(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows of the micro-batches written under ``root``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, {_BATCH_DIR} bigint").parquet(root).drop(_BATCH_DIR)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --- URL list ----------------------------------------------------------------------------

PARSED_SEARCH_SCHEMA = (
    "search_url string, page_no int, html string, html_sha string, n_anchors int, "
    "links array<struct<pos:int,href:string>>"
)
_PAGE = ["search_url", "page_no"]


def frontier_from_parsed(parsed: DataFrame) -> DataFrame:
    """The URL list from parsed search pages that may hold repeats.

    Identical page rows count once (same HTML digest); the versions of one
    page are numbered in binary order of their HTML, as a batch build
    numbers them.  Only the compact columns are read for that, and the
    HTML itself only for pages stored in more than one version.
    """
    compact = parsed.select(
        *_PAGE, "html_sha", "n_anchors", "links"
    ).dropDuplicates([*_PAGE, "html_sha"])
    several = (
        compact.groupBy(*_PAGE).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select(*_PAGE)
    )
    if several.isEmpty():
        versions = compact.withColumn("version", F.lit(0))
    else:
        order = (
            parsed.join(several, _PAGE, "left_semi")
            .select(*_PAGE, "html_sha", "html")
            .dropDuplicates([*_PAGE, "html_sha"])
            .withColumn(
                "version",
                F.dense_rank().over(Window.partitionBy(*_PAGE).orderBy("html")) - 1,
            )
            .drop("html")
        )
        versions = compact.join(order, [*_PAGE, "html_sha"], "left").withColumn(
            "version", F.coalesce(F.col("version"), F.lit(0))
        )
    return crawl.frontier_from_parsed_pages(versions.drop("html_sha"))


def run_frontier_stream(search_pages: DataFrame, state_dir: str, frontier_path: str,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Maintain the URL list at ``frontier_path`` while search pages arrive.

    ``search_pages`` is a streaming DataFrame of (search_url, page_no,
    html, ...).  Parsed pages go to ``state_dir/parsed``; the checkpoint
    is ``state_dir/checkpoint``.
    """
    parsed_root = f"{state_dir.rstrip('/')}/parsed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_search_pages_with_html(batch).withColumn("html_sha", F.sha2("html", 256))
        parsed.write.mode("overwrite").parquet(_batch_path(parsed_root, batch_id))
        stored = _stored(spark, parsed_root, PARSED_SEARCH_SCHEMA)
        write_url_frontier(frontier_from_parsed(stored), frontier_path)

    return _start(search_pages, handle, f"{state_dir.rstrip('/')}/checkpoint", available_now,
                  processing_time)


# --- listings ------------------------------------------------------------------------------

INGESTED_SCHEMA = (
    "url string, title string, id string, latitude double, longitude double, "
    "short_address string, address_parts array<string>, "
    "main_info array<struct<title:string,value:string,ext:string>>, description string, "
    "other_info map<string,string>, image_urls array<string>, fetched_at timestamp_ntz, "
    "id_key string"
)
# Per id, the earliest fetch time seen so far (microseconds since the epoch).
FIRST_FETCH_STATE = "first_fetch_us long"
_GROUP = "_group"
_HAS_ID = "_has_id"


def ingested_listings(spark: SparkSession, store: str) -> DataFrame:
    """The listings the stream appended, per id the records of its earliest fetch."""
    if not path_exists(spark, store):
        rows = spark.createDataFrame([], INGESTED_SCHEMA)
    else:
        rows = spark.read.schema(INGESTED_SCHEMA).parquet(store)
    return _first_fetches(rows, "fetched_at").select(*RAW_LISTING_FIELDS)


def _first_fetches(rows: DataFrame, fetched_at: str) -> DataFrame:
    """Per id the records of its earliest fetch; records without an id are all kept.

    The earliest fetch per id is a grouped minimum (partial aggregation before
    the shuffle), joined back.
    """
    rows = rows.withColumn("id_key", crawl.normalize_id(F.col("id")))
    keyed = rows.where(F.col("id_key").isNotNull())
    first = keyed.groupBy("id_key").agg(F.min(fetched_at).alias("_first"))
    kept = keyed.join(first, "id_key").where(F.col(fetched_at) == F.col("_first"))
    return kept.drop("_first").unionByName(rows.where(F.col("id_key").isNull())).drop("id_key")


def _keep_first_fetch(key, batches, state):
    """Per id: emit the records of a fetch no later than any seen before.

    The state holds the earliest fetch time of the id.  Records of a later
    fetch are skipped; records of an earlier one (a page that arrived
    late) are emitted and become the id's first fetch.  Records without an
    id each form their own group and are emitted without keeping state.
    """
    import pandas as pd

    frame = pd.concat(list(batches), ignore_index=True)
    if frame.empty:
        return
    out_cols = [c for c in frame.columns if c not in (_GROUP, _HAS_ID)]
    if not bool(frame[_HAS_ID].iloc[0]):
        yield frame[out_cols]
        return
    fetched = pd.to_datetime(frame["fetched_at"])
    batch_first = fetched.min()
    batch_first_us = int(batch_first.value // 1000)
    if state.exists:
        (known_us,) = state.get
        if known_us < batch_first_us:
            return
        if batch_first_us < known_us:
            state.update((batch_first_us,))
    else:
        state.update((batch_first_us,))
    yield frame.loc[fetched == batch_first, out_cols]


def new_listing_stream(detail_pages: DataFrame, frontier: DataFrame,
                       seen_ids: DataFrame) -> DataFrame:
    """Listings parsed from arriving detail pages, earliest fetch per id.

    Only pages whose URL is on the ``frontier`` are parsed; ids among
    ``seen_ids`` (one trailing ".0" removed on both sides) are dropped.
    Per id, Spark's state store remembers the earliest fetch, so a later
    fetch of an appended id is skipped however far apart the two arrive.
    """
    urls = checked_broadcast(frontier.select("url").distinct())
    pages = detail_pages.join(urls, "url", "left_semi")
    records = crawl.new_listings_only(listing_records(parse_detail_pages(pages)), seen_ids)
    keyed = records.withColumn("id_key", crawl.normalize_id(F.col("id"))).select(
        *RAW_LISTING_FIELDS, "fetched_at", "id_key",
        F.col("id_key").isNotNull().alias(_HAS_ID),
        # Records without an id get a group of their own, spread over tasks.
        F.coalesce(
            F.concat(F.lit("id:"), F.col("id_key")),
            F.concat(F.lit("page:"), F.col("url"), F.lit("@"), F.col("fetched_at").cast("string")),
        ).alias(_GROUP),
    )
    return keyed.groupBy(_GROUP).applyInPandasWithState(
        _keep_first_fetch,
        outputStructType=INGESTED_SCHEMA,
        stateStructType=FIRST_FETCH_STATE,
        outputMode="append",
        timeoutConf="NoTimeout",
    )


def run_ingest_stream(detail_pages: DataFrame, frontier: DataFrame, seen_ids: DataFrame,
                      store: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append new listings parsed from arriving detail pages to ``store``.

    ``detail_pages`` is a streaming DataFrame of (url, html, fetched_at).
    The Parquet file sink commits each micro-batch through its metadata
    log, so together with the checkpoint a restart neither loses nor
    repeats a row.  Read the result with ``ingested_listings``.
    """
    writer = (
        new_listing_stream(detail_pages, frontier, seen_ids)
        .writeStream.format("parquet")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --- one store for batches and a stream --------------------------------------------------------


def follow_into_store(detail_pages: DataFrame, frontier: DataFrame, seen_ids: DataFrame, store: str,
                      checkpoint: str, stream_key: str = "stream", available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Add new listings of arriving detail pages to a store that batches fill too.

    The store is that of ``landlens.plans.crawl.ingest``, with the same layout.  Each
    micro-batch is a chunk of the batch ``stream_key``, so one that runs again after
    a restart is not added twice.  Listings that other batches have stored count
    as seen.  Read the result with ``stored_listings``.
    """
    spark = detail_pages.sparkSession
    others = listing_store.read_store(spark, store, STORED_LISTING, except_batch=stream_key)
    seen = seen_ids.select("raw_id").unionByName(others.select(F.col("id").alias("raw_id")))

    def add(records: DataFrame, nth: int) -> None:
        listing_store.commit_chunk(to_stored(records), store, stream_key, nth)

    return _start(new_listing_stream(detail_pages, frontier, seen), add, checkpoint, available_now, processing_time)


def stored_listings(spark: SparkSession, store: str, stream_key: str = "stream") -> DataFrame:
    """All raw listings of a store: those of batches, and per id the earliest fetch of the stream's."""
    batches = listing_store.read_store(spark, store, STORED_LISTING, except_batch=stream_key)
    followed = listing_store.read_store(spark, store, STORED_LISTING, batch_key=stream_key)
    return from_stored(batches.unionByName(_first_fetches(followed, "scraped_at")))
