"""Streaming URL list and ingestion equal their batch counterparts.

The stored pages are split into files that arrive one per micro-batch, in
an order where later pages and later fetches come first; the final results
must match the batch jobs over the whole table, and a restart from the
checkpoint must change nothing.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from landlens.operators import crawl
from landlens.plans.crawl import listing_records
from landlens.operators.pages import parse_detail_pages
from landlens.sources.frontier import read_url_frontier_path
from landlens.streaming.crawl import ingested_listings, run_frontier_stream, run_ingest_stream


def _split_into_files(df, key, n, folder):
    """Write ``df`` as ``n`` Parquet files, group ``n-1`` first, so that
    rows with a larger ``key`` bucket arrive earlier."""
    os.makedirs(folder)
    bucketed = df.withColumn("_b", F.ntile(n).over(Window.orderBy(key)))
    for i, b in enumerate(range(n, 0, -1)):
        part = f"{folder}/_part{b}"
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(part)
        (name,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        target = f"{folder}/batch-{i:02d}.parquet"
        os.rename(f"{part}/{name}", target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


def _stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_frontier_stream_equals_batch_build(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/search_pages.parquet")
    work = tempfile.mkdtemp(prefix="frontier-stream-")
    _split_into_files(pages, F.col("page_no"), 3, f"{work}/in")
    state, out = f"{work}/state", f"{work}/frontier"

    run_frontier_stream(_stream_of(spark, f"{work}/in", pages.schema), state, out).awaitTermination()
    streamed = read_url_frontier_path(spark, out)
    expected = crawl.build_frontier(pages)
    assert streamed.count() == expected.count()
    assert streamed.exceptAll(expected).count() == 0

    # A restart finds nothing new and leaves the list as it is.
    run_frontier_stream(_stream_of(spark, f"{work}/in", pages.schema), state, out).awaitTermination()
    assert read_url_frontier_path(spark, out).exceptAll(expected).count() == 0


def _comparable(df):
    return df.select(
        *[F.to_json(c).alias(c) if c in ("address_parts", "main_info", "image_urls") else
          F.to_json(F.map_entries(c)).alias(c) if c == "other_info" else F.col(c)
          for c in df.columns]
    )


def test_ingest_stream_keeps_earliest_fetch_per_id(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/detail_pages.parquet")
    frontier = spark.read.parquet(f"{sf001}/frontier_urls.parquet")
    seen = spark.read.parquet(f"{sf001}/seen_ids.parquet")
    work = tempfile.mkdtemp(prefix="ingest-stream-")
    _split_into_files(pages, F.col("fetched_at"), 3, f"{work}/in")
    store, ckpt = f"{work}/listings", f"{work}/checkpoint"

    run_ingest_stream(_stream_of(spark, f"{work}/in", pages.schema), frontier, seen, store,
                      ckpt).awaitTermination()
    streamed = ingested_listings(spark, store)

    # Brute force over the whole table: parse every frontier page, drop stored
    # ids, keep per id the records of the earliest fetch.
    on_list = pages.join(frontier.select("url").distinct(), "url", "left_semi")
    records = crawl.new_listings_only(listing_records(parse_detail_pages(on_list)), seen)
    records = records.withColumn("k", crawl.normalize_id(F.col("id")))
    first = records.groupBy("k").agg(F.min("fetched_at").alias("f"))
    expected = records.join(first, "k", "left").where(
        F.col("k").isNull() | (F.col("fetched_at") == F.col("f"))
    ).select(*streamed.columns)

    assert streamed.count() == expected.count() > 0
    assert _comparable(streamed).exceptAll(_comparable(expected)).count() == 0

    # A restart appends nothing.
    before = spark.read.parquet(store).count()
    run_ingest_stream(_stream_of(spark, f"{work}/in", pages.schema), frontier, seen, store,
                      ckpt).awaitTermination()
    assert spark.read.parquet(store).count() == before


def test_frontier_stream_orders_page_versions_like_batch(spark):
    # Made-up search pages: page 1 is stored in two versions that arrive in
    # different micro-batches; ranking depends on the versions' HTML order.
    host = "https://nhadat.example"

    def page(hrefs):
        return "<html><body>" + "".join(
            f'<a class="js__product-link-for-product-id" href="{h}">x</a>' for h in hrefs
        ) + "</body></html>"

    schema = "search_url string, page_no int, html string, fetched_at timestamp_ntz"
    first = [(f"{host}/ban/", 1, page(["/b", "/0x"]), None), (f"{host}/ban/", 2, page(["/c"]), None)]
    second = [(f"{host}/ban/", 1, page(["/a", "/b"]), None), (f"{host}/ban/", 2, page(["/c"]), None)]
    work = tempfile.mkdtemp(prefix="frontier-versions-")
    for i, rows in enumerate([first, second]):
        part = f"{work}/in/_p{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        (name,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        target = f"{work}/in/b{i}.parquet"
        os.rename(f"{part}/{name}", target)
        os.utime(target, (2_000_000 + i, 2_000_000 + i))
    out = f"{work}/frontier"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    run_frontier_stream(stream, f"{work}/state", out).awaitTermination()
    got = [(r["url"], r["ord"]) for r in read_url_frontier_path(spark, out).orderBy("ord").collect()]
    whole = spark.createDataFrame(first + second, schema)
    expected = [(r["url"], r["ord"]) for r in crawl.build_frontier(whole).orderBy("ord").collect()]
    assert got == expected
    assert [u for u, _ in got] == [f"{host}/a", f"{host}/b", f"{host}/0x", f"{host}/c"]
