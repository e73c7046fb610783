"""Crawl bookkeeping: search pagination, URL lists and stored ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landlens.operators.joins import checked_broadcast, materialized
from landlens.operators.pages import parse_search_pages, site_root

# A search stops after this many consecutive pages that add no new URL.
STALE_PAGES_BEFORE_STOP = 3


def search_page_urls(search_pages: DataFrame) -> DataFrame:
    """For each search, the URLs of pages 1..N, N its largest stored page.

    Page 1 is the search URL itself; page n is the URL without trailing
    slashes followed by "/p<n>".
    """
    last = search_pages.groupBy("search_url").agg(F.max("page_no").cast("int").alias("n"))
    pages = last.select(
        "search_url", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page_no")
    ).where(F.col("n") >= 1)
    base = F.regexp_replace(F.col("search_url"), "/+$", "")
    return pages.select(
        "search_url",
        F.col("page_no").cast("int"),
        F.when(F.col("page_no") == 1, F.col("search_url"))
        .otherwise(F.concat(base, F.lit("/p"), F.col("page_no").cast("string")))
        .alias("url"),
    )


def _absolute(href: Column, search_url: Column) -> Column:
    return F.when(href.startswith("/"), F.concat(site_root(search_url), href)).otherwise(href)


def listing_links(parsed_pages: DataFrame) -> DataFrame:
    """(search_url, page_no, version, pos, url) of every product link."""
    exploded = parsed_pages.select(
        "search_url", "page_no", "version", F.explode("links").alias("link")
    )
    return exploded.select(
        "search_url",
        "page_no",
        "version",
        F.col("link.pos").alias("pos"),
        _absolute(F.col("link.href"), F.col("search_url")).alias("url"),
    )


def extract_listing_links(search_pages: DataFrame) -> DataFrame:
    """Listing links of each stored search page, in page order (1-based pos)."""
    links = listing_links(parse_search_pages(search_pages))
    return links.select("search_url", "page_no", "pos", "url")


def kept_pages(parsed_pages: DataFrame, links: DataFrame) -> DataFrame:
    """(search_url, page_no) of pages read before each search stops.

    A search is read by page number from 1.  It stops before a page with
    no product-link anchor or a missing page number, and after the third
    consecutive page that adds no URL unseen earlier in the search.

    Every step is a grouped aggregate or an equi-join on (search, page), so
    a search with a huge number of pages is spread over many tasks instead
    of being ordered in one window partition.  Pages before the stop are
    all read, so "unseen on earlier kept pages" is "first seen on this page".
    """
    pages = parsed_pages.groupBy("search_url", "page_no").agg(
        F.max("n_anchors").alias("n_anchors")
    )
    first_seen = links.groupBy("search_url", "url").agg(F.min("page_no").alias("first_page"))
    new_per_page = first_seen.groupBy("search_url", F.col("first_page").alias("page_no")).agg(
        F.count(F.lit(1)).alias("n_new")
    )
    flagged = pages.join(new_per_page, ["search_url", "page_no"], "left").select(
        "search_url",
        "page_no",
        (F.col("n_anchors") == 0).alias("empty"),
        (F.coalesce(F.col("n_new"), F.lit(0)) == 0).alias("stale"),
    )

    def shifted(back: int, name: str) -> DataFrame:
        # Each page with the flags of the page ``back`` numbers before it.
        return flagged.select(
            "search_url",
            (F.col("page_no") + back).alias("page_no"),
            F.col("stale").alias(name),
        )

    # A run of stale pages ends a search at its third page.
    runs = (
        flagged.join(shifted(1, "stale_1"), ["search_url", "page_no"], "left")
        .join(shifted(2, "stale_2"), ["search_url", "page_no"], "left")
    )
    stop_at = F.when(
        F.col("stale") & F.coalesce(F.col("stale_1"), F.lit(False))
        & F.coalesce(F.col("stale_2"), F.lit(False)) & (F.col("page_no") >= STALE_PAGES_BEFORE_STOP),
        F.col("page_no"),
    )
    # The first unreadable page: an empty one, or a number whose page is missing.
    missing_before = (
        flagged.where(F.col("page_no") > 1)
        .select("search_url", (F.col("page_no") - 1).alias("page_no"))
        .join(flagged.select("search_url", "page_no"), ["search_url", "page_no"], "left_anti")
    )
    limits = (
        runs.groupBy("search_url").agg(
            F.min(stop_at).alias("stop_page"),
            F.min(F.when(F.col("empty"), F.col("page_no"))).alias("first_empty"),
            F.min("page_no").alias("first_page"),
        )
        .join(
            missing_before.groupBy("search_url").agg(F.min("page_no").alias("first_missing")),
            "search_url",
            "left",
        )
    )
    big = F.lit(2**31 - 1)
    last_kept = F.least(
        F.coalesce(F.col("first_empty") - 1, big),
        F.coalesce(F.col("first_missing") - 1, big),
        F.coalesce(F.col("stop_page"), big),
        # A search without page 1 reads nothing.
        F.when(F.col("first_page") != 1, F.lit(0)).otherwise(big),
    )
    return (
        flagged.join(checked_broadcast(limits.select("search_url", last_kept.alias("last"))),
                     "search_url")
        .where(F.col("page_no") <= F.col("last"))
        .select("search_url", "page_no")
    )


def pagination_cutoff(search_pages: DataFrame) -> DataFrame:
    """Links of the pages a crawl reads before it stops (repeats included)."""
    parsed = materialized(parse_search_pages(search_pages))
    links = listing_links(parsed)
    kept = kept_pages(parsed, links)
    return links.join(kept, ["search_url", "page_no"], "left_semi").select(
        "search_url", "page_no", "pos", "url"
    )


def global_rank(df: DataFrame, order: list[Column], name: str = "ord") -> DataFrame:
    """Add a dense 1-based rank over a total order without one-task sorting.

    Rows are range-partitioned and sorted in parallel; each partition
    numbers its rows locally and adds the row count of the partitions
    before it (a table with one row per partition).
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = materialized(
        df.repartitionByRange(parts, *order)
        .withColumn("_part", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        local.join(checked_broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def first_seen_urls(links: DataFrame) -> DataFrame:
    """One row per distinct URL with ``ord``, the 1-based rank of its first
    occurrence by (search_url, page_no, version, pos)."""
    first = links.groupBy("url").agg(
        F.min(F.struct("search_url", "page_no", "version", "pos")).alias("first")
    )
    ranked = global_rank(
        first,
        [F.col("first.search_url"), F.col("first.page_no"), F.col("first.version"),
         F.col("first.pos"), F.col("url")],
    )
    return ranked.select("url", "ord")


def dedupe_urls(search_pages: DataFrame) -> DataFrame:
    """Distinct listing URLs of all stored search pages in first-seen order."""
    return first_seen_urls(listing_links(parse_search_pages(search_pages)))


def frontier_from_parsed_pages(parsed: DataFrame) -> DataFrame:
    """The URL list from parsed pages (search_url, page_no, version, n_anchors, links)."""
    links = listing_links(parsed)
    kept = links.join(kept_pages(parsed, links), ["search_url", "page_no"], "left_semi")
    return first_seen_urls(kept)


def build_frontier(search_pages: DataFrame) -> DataFrame:
    """The ordered, de-duplicated URL list of the pages before each stop."""
    return frontier_from_parsed_pages(materialized(parse_search_pages(search_pages)))


# --- stored ids --------------------------------------------------------------------


def normalize_id(col: Column) -> Column:
    """An id without one trailing ".0" ("123.0" -> "123"); nothing is trimmed."""
    return F.when(col.endswith(".0"), col.substr(F.lit(1), F.length(col) - 2)).otherwise(col)


def new_listings_only(batch: DataFrame, seen_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of ``batch`` whose id is not among the stored ids.

    Both sides lose one trailing ".0"; a NULL stored id matches nothing and
    a NULL batch id is kept.  The stored-id side is broadcast only behind a
    size check; otherwise both sides shuffle on the id.
    """
    stored = (
        seen_ids.select(normalize_id(F.col("raw_id")).alias("_seen"))
        .where(F.col("_seen").isNotNull())
        .distinct()
    )
    keyed = batch.withColumn("_key", normalize_id(F.col(id_col)))
    return keyed.join(
        checked_broadcast(stored), keyed["_key"] == stored["_seen"], "left_anti"
    ).drop("_key")


def slice_frontier(frontier: DataFrame, start: int = 0, count: int | None = 3000) -> DataFrame:
    """Rows ranked start+1 .. start+count by (ord, url); count 0/None means all.

    A bounded count is a distributed top-k (no full sort).
    """
    ordered = frontier.select("url", "ord").orderBy("ord", "url")
    if start:
        ordered = ordered.offset(start)
    if count:
        ordered = ordered.limit(count)
    return ordered


#: After so many failed attempts a URL is given up.
MOST_ATTEMPTS = 3


def pending_fetches(frontier: DataFrame, pages: DataFrame) -> DataFrame:
    """The URLs of the list that still have to be fetched, with their ``attempts`` so far.

    ``pages`` has the ``url``, ``fetched_at`` and ``has_container`` of each stored page.  A URL is done once
    one of its pages holds a listing, and given up after three attempts; pages
    repeated with one fetch time are one attempt.
    """
    tried = pages.groupBy("url").agg(
        F.countDistinct("fetched_at").cast("int").alias("attempts"), F.bool_or("has_container").alias("done")
    )
    attempts = F.coalesce("attempts", F.lit(0))
    left = frontier.join(tried, "url", "left").filter(~F.coalesce("done", F.lit(False)) & (attempts < MOST_ATTEMPTS))
    return left.select("url", "ord", attempts.alias("attempts"))
