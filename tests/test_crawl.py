"""Pages to records, pagination, URL lists, stored ids and exactly-once ingestion.

Every page, URL and id here is made up for the test.
"""

from __future__ import annotations

import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from landlens.operators import crawl, pages as page_parsing
from landlens.operators.pages import parse_detail_page, parse_search_page
from landlens.plans import crawl as plan
from landlens.schemas import STORED_LISTING
from landlens.session import fresh_dir
from landlens.sources import frontier as frontier_io
from landlens.sources import store as listing_store

TS = datetime.datetime(2025, 5, 1, 8, 0)
HOST = "https://nhadat.example"


def search_html(hrefs):
    cards = "".join(
        f'<div class="card"><a class="x js__product-link-for-product-id" href="{h}">Tin</a></div>'
        for h in hrefs
    )
    return f"<html><body><a href='/other'>menu</a>{cards}</body></html>"


DETAIL = """
<html><head>
<meta property="og:image" content="https://img.example/1.jpg">
<meta property="og:image" content="">
<meta property="og:image" content="https://img.example/1.jpg">
<script type="application/ld+json">{"@type": "BreadcrumbList", "itemListElement":
 [{"name": "Bán"}, {"name": "Hồ Chí Minh"}, {"x": 1}, {"name": "Quận 3"}]}</script>
</head><body>
<h1 class="re__pr-title pr-title">  Bán nhà &amp; đất  </h1>
<span class="re__pr-short-description">Đường Lê Lợi, Phường 1, Quận 3, Hồ Chí Minh</span>
<div id="product-detail-web" prid="4321">
  <div class="re__pr-short-info-item"><span class="title">Mức giá</span><span class="value">5 tỷ</span>
    <span class="ext">~100 triệu/m²</span></div>
  <div class="re__pr-short-info-item"><span class="title">Diện tích</span><span class="value">50 m²</span></div>
  <div class="re__detail-content">Nhà đẹp<br/>Sổ hồng</div>
  <div class="re__pr-other-info-display">
    <div class="re__pr-specs-content-item"><span class="re__pr-specs-content-item-title">Số tầng</span>
      <span class="re__pr-specs-content-item-value">2 tầng</span></div>
    <div class="re__pr-specs-content-item"><span class="re__pr-specs-content-item-title">Số tầng</span>
      <span class="re__pr-specs-content-item-value">3 tầng</span></div>
    <div class="re__pr-specs-content-item"><span class="re__pr-specs-content-item-title">Hướng</span>
      <span class="re__pr-specs-content-item-value"></span></div>
  </div>
</div>
<script>initListingHistoryLazy({latitude: 10.5});</script>
<script>initListingHistoryLazy({latitude: 10.75, longitude: 106.25});</script>
</body></html>
"""


def test_detail_page_fields():
    rec = parse_detail_page(DETAIL)
    assert rec["has_container"] and rec["id"] == "4321"
    assert rec["title"] == "Bán nhà & đất"
    assert rec["short_address"] == "Đường Lê Lợi, Phường 1, Quận 3, Hồ Chí Minh"
    assert rec["description"] == "Nhà đẹp\nSổ hồng"
    assert (rec["latitude"], rec["longitude"]) == (10.75, 106.25)
    assert rec["main_info"] == [
        {"title": "Mức giá", "value": "5 tỷ", "ext": "~100 triệu/m²"},
        {"title": "Diện tích", "value": "50 m²", "ext": None},
    ]
    assert rec["other_info"] == [{"key": "Số tầng", "value": "3 tầng"}]
    assert rec["image_urls"] == ["https://img.example/1.jpg", "https://img.example/1.jpg"]
    # No breadcrumb links, so the JSON-LD list gives the names it has.
    assert rec["address_parts"] == ["Bán", "Hồ Chí Minh", "Quận 3"]


def test_page_without_container_and_breadcrumb_links():
    assert parse_detail_page("<html><body>Tin đã hết hạn</body></html>") == {"has_container": False}
    html = DETAIL.replace(
        "<h1", '<div class="re__breadcrumb js__breadcrumb"><a class="re__link-se">Bán</a>'
        '<a class="re__link-se"> </a><a class="re__link-se">Hà Nội</a></div><h1', 1
    )
    assert parse_detail_page(html)["address_parts"] == ["Bán", "Hà Nội"]


def test_search_page_links_keep_positions_of_empty_hrefs():
    parsed = parse_search_page(search_html(["/a-pr1", "", f"{HOST}/b-pr2", "/a-pr1"]))
    assert parsed["n_anchors"] == 4
    assert parsed["links"] == [
        {"pos": 1, "href": "/a-pr1"}, {"pos": 3, "href": f"{HOST}/b-pr2"}, {"pos": 4, "href": "/a-pr1"},
    ]


def _search_pages(spark, pages):
    rows = [(f"{HOST}/ban-nha/", n, search_html(h), TS) for n, h in pages]
    return spark.createDataFrame(rows, "search_url string, page_no int, html string, fetched_at timestamp_ntz")


def test_pagination_stops_after_three_stale_pages(spark):
    # Pages {a, b}, {b, c}, {a}, {a}, {a}, {d}: the third stale page is the last read.
    pages = _search_pages(spark, [(1, ["/a", "/b"]), (2, ["/b", "/c"]), (3, ["/a"]), (4, ["/a"]),
                                  (5, ["/a"]), (6, ["/d"])])
    kept = crawl.pagination_cutoff(pages).select("page_no").distinct().collect()
    assert sorted(r["page_no"] for r in kept) == [1, 2, 3, 4, 5]
    urls = crawl.build_frontier(pages).orderBy("ord").collect()
    assert [(r["url"], r["ord"]) for r in urls] == [(f"{HOST}/a", 1), (f"{HOST}/b", 2), (f"{HOST}/c", 3)]
    # Without the cut-off every distinct link counts, in first-seen order.
    all_urls = crawl.dedupe_urls(pages).orderBy("ord").collect()
    assert [r["url"] for r in all_urls][-1] == f"{HOST}/d"


def test_pagination_stops_before_an_empty_or_missing_page(spark):
    gap = _search_pages(spark, [(1, ["/a"]), (2, ["/b"]), (4, ["/c"])])
    assert sorted(r["url"] for r in crawl.build_frontier(gap).collect()) == [f"{HOST}/a", f"{HOST}/b"]
    empty = _search_pages(spark, [(1, ["/a"]), (2, []), (3, ["/c"])])
    assert [r["url"] for r in crawl.build_frontier(empty).collect()] == [f"{HOST}/a"]


def test_search_page_urls(spark):
    pages = _search_pages(spark, [(1, ["/a"]), (3, ["/b"])])
    got = crawl.search_page_urls(pages).orderBy("page_no").collect()
    assert [r["url"] for r in got] == [f"{HOST}/ban-nha/", f"{HOST}/ban-nha/p2", f"{HOST}/ban-nha/p3"]


def test_new_listings_only_normalises_trailing_zero(spark):
    batch = spark.createDataFrame([("1",), ("2",), ("2",), (None,), ("3.0",)], "id string")
    seen = spark.createDataFrame([("1.0",), (None,), (" 3 ",), ("3",)], "raw_id string")
    got = sorted((r["id"] or "") for r in crawl.new_listings_only(batch, seen).collect())
    assert got == ["", "2", "2"]


def test_slice_frontier_orders_by_ord_then_url(spark):
    urls = spark.createDataFrame([("c", 2), ("b", 2), ("a", 5), ("d", 1)], "url string, ord bigint")
    assert [r["url"] for r in crawl.slice_frontier(urls, 1, 2).collect()] == ["b", "c"]
    assert crawl.slice_frontier(urls, 0, 0).count() == 4


def test_write_url_frontier_skips_an_empty_list(spark):
    path = fresh_dir(spark, "frontier-test")
    urls = spark.createDataFrame([("a", 1), ("b", 2)], "url string, ord bigint")
    assert frontier_io.write_url_frontier(urls, path)
    assert not frontier_io.write_url_frontier(urls.where(F.lit(False)), path)
    assert frontier_io.read_url_frontier_path(spark, path).count() == 2


def _detail_pages(spark, n):
    rows = [(f"{HOST}/nha-pr{i}", DETAIL.replace('prid="4321"', f'prid="{i}"'), TS) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "url string, html string, fetched_at timestamp_ntz")


def test_ingest_resumes_exactly_once(spark):
    pages = _detail_pages(spark, 6)
    frontier = spark.createDataFrame([(f"{HOST}/nha-pr{i}", i) for i in range(1, 7)], "url string, ord bigint")
    seen = spark.createDataFrame([("2.0",)], "raw_id string")
    store = fresh_dir(spark, "store-test")
    # Stopped after one of three chunks, then started twice more.
    plan.ingest(frontier, pages, seen, store=store, batch_key="may", chunks=3, stop_after=1)
    plan.ingest(frontier, pages, seen, store=store, batch_key="may", chunks=3)
    done = plan.ingest(frontier, pages, seen, store=store, batch_key="may", chunks=3)
    ids = sorted(r["id"] for r in done.collect())
    assert ids == ["1", "3", "4", "5", "6"]
    stored = listing_store.read_store(spark, store, STORED_LISTING)
    assert stored.count() == 5


def test_later_batches_add_to_the_same_store(spark):
    pages = _detail_pages(spark, 8)
    urls = lambda ids: spark.createDataFrame([(f"{HOST}/nha-pr{i}", i) for i in ids], "url string, ord bigint")
    seen = spark.createDataFrame([("8",)], "raw_id string")
    store = fresh_dir(spark, "store-test")
    plan.ingest(urls([1, 2, 3]), pages, seen, store=store, batch_key="may", chunks=3)
    # The second list repeats a stored listing; its batch is stopped and resumed.
    second = urls([3, 4, 5, 6, 7, 8])
    plan.ingest(second, pages, seen, store=store, batch_key="june", chunks=3, stop_after=1)
    done = plan.ingest(second, pages, seen, store=store, batch_key="june", chunks=3)
    assert sorted(r["id"] for r in done.collect()) == ["4", "5", "6", "7"]
    stored = listing_store.read_store(spark, store, STORED_LISTING)
    assert sorted(r["id"] for r in stored.collect()) == ["1", "2", "3", "4", "5", "6", "7"]


def detail(inner: str, head: str = "") -> dict:
    return parse_detail_page(f'<head>{head}</head><div id="product-detail-web" prid="7">{inner}</div>')


def test_nesting_of_any_depth():
    deep = "<b>" * 100_000 + "low" + "</i>" * 1000
    page = detail(f'<h1 class="re__pr-title">Title</h1><div class="re__detail-content">high {deep}</div>')
    assert (page["title"], page["description"]) == ("Title", "high low")


def test_missing_end_tags():
    item = '<li class="re__pr-short-info-item"><span class="title">{}</span>{}'
    value = '<p class="value">5<p class="ext">~6'
    page = detail("<ul>" + item.format("A", "") + item.format("B", value) + "</ul>")
    assert page["main_info"] == [{"title": "A", "value": None, "ext": None}, {"title": "B", "value": "5", "ext": "~6"}]
    spec = '<dd class="re__pr-specs-content-item"><i class="re__pr-specs-content-item-title">{}</i>{}'
    value = '<i class="re__pr-specs-content-item-value">{}</i>'
    page = detail('<dl class="re__pr-other-info-display">' + spec.format("a", "") + spec.format("b", value.format(2)) + "</dl>")
    assert page["other_info"] == [{"key": "b", "value": "2"}]


def test_breadcrumbs_without_a_name():
    names = '{"@type": "BreadcrumbList", "itemListElement": [{"name": null}, {"name": "P"}, {}, {"name": "D"}]}'
    assert detail("", f'<script type="application/ld+json">{names}</script>')["address_parts"] == ["P", "D"]


def test_detail_pages_of_a_large_batch_are_parsed_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"url": [str(i) for i in range(250)], "html": [DETAIL, None] * 125})
    parse = page_parsing._parsed_batches(parse_detail_page, page_parsing.DETAIL_FIELDS, ["url"])
    parts = list(parse(iter([batch])))
    assert max(part.num_rows for part in parts) <= page_parsing.PAGES_AT_ONCE
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["url"] for row in rows] == batch["url"].to_pylist()
    assert [row["id"] for row in rows] == ["4321", None] * 125


def test_search_pages_of_a_large_batch_are_parsed_a_few_at_a_time():
    html = [search_html([f"/a-pr{i}", "", "/b"]) for i in range(250)]
    parse = page_parsing._search_batches(page_parsing.PRODUCT_LINK_CLASS, ["html"])
    parts = list(parse(iter([pa.RecordBatch.from_pydict({"html": html})])))
    assert max(part.num_rows for part in parts) <= page_parsing.PAGES_AT_ONCE
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["html"] for row in rows] == html
    assert [row["links"][0]["href"] for row in rows] == [f"/a-pr{i}" for i in range(250)]
    assert {(row["n_anchors"], len(row["links"])) for row in rows} == {(3, 2)}
