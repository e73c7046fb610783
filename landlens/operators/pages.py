"""Stored web pages to records.

Detail pages become raw listings and search pages become listing links.
HTML cannot be parsed by Spark's built-ins (``xpath`` rejects ordinary
HTML), so one Arrow pass per partition parses each page with the
standard-library parser and hands back every selected element at once as
nested columns; everything after it (URL joins, filters, maps) is column
expressions.  Only the columns the parser needs are shipped to Python, where
a worker holds the text of a few pages at a time, however many a batch brings.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from landlens.schemas import SUMMARY_ITEM
from landlens.operators.joins import checked_broadcast
from landlens.session import ship_package

# Elements without an end tag.
_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
# Elements whose boundaries break lines in rendered text.
_BLOCK = {
    "address", "article", "aside", "blockquote", "dd", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "tr",
    "ul", "title",
}
# Elements that end where one of the same kind starts, up to the element that holds them.
_ENDS_BEFORE = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# A paragraph ends where a block starts.
_P_ENDS_BEFORE = ({"p"}, {"body", "button", "td", "th", "li", "div", "section", "article"})
# Elements whose content is not rendered text.
_HIDDEN = {"script", "style", "head", "template", "noscript"}


class _Node:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "_Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.classes = set((attrs.get("class") or "").split())
        self.children: list = []
        self.parent = parent

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, _Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, _Node)]))

    def raw_text(self) -> str:
        """Concatenated character data (for scripts)."""
        return "".join(c for c in self.children if isinstance(c, str))

    def has_ancestor_class(self, cls: str) -> bool:
        node = self.parent
        while node is not None:
            if cls in node.classes:
                return True
            node = node.parent
        return False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {}, None)
        self.stack = [self.root]
        self.open = Counter()

    def handle_starttag(self, tag, attrs):
        if tag in _ENDS_BEFORE:
            self._end_before(*_ENDS_BEFORE[tag])
        if tag in _BLOCK:
            self._end_before(*_P_ENDS_BEFORE)
        self.handle_startendtag(tag, attrs)
        if tag not in _VOID:
            self.stack.append(self.stack[-1].children[-1])
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        if self.open[tag]:
            self._end_before({tag}, set())

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def _end_before(self, tags, holders):
        """End the innermost open element of ``tags``, and all in it, unless one of ``holders`` is nearer."""
        if not any(self.open[tag] for tag in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                self.open.subtract(node.tag for node in self.stack[i:])
                del self.stack[i:]
                return
            if self.stack[i].tag in holders:
                return


def parse_html(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def element_text(node: _Node | None) -> str | None:
    """Rendered text: entities decoded, <br> and block edges as newlines, trimmed."""
    if node is None:
        return None
    out: list[str] = []

    def newline():
        if out and not out[-1].endswith("\n"):
            out.append("\n")

    # What is left to visit, last first; None stands for the end of a block.
    left = node.children[::-1]
    while left:
        child = left.pop()
        if child is None:
            newline()
        elif isinstance(child, str):
            out.append(child)
        elif child.tag == "br":
            out.append("\n")
        elif child.tag not in _HIDDEN:
            if child.tag in _BLOCK:
                newline()
                left.append(None)
            left.extend(child.children[::-1])
    return "".join(out).strip()


def _first(nodes, pred):
    for n in nodes:
        if pred(n):
            return n
    return None


def _has_class(cls: str):
    return lambda n: cls in n.classes


_LAT = re.compile(r"latitude:\s*([\d.]+)")
_LON = re.compile(r"longitude:\s*([\d.]+)")


def _number(text: str) -> float | None:
    try:
        return float(text)
    except ValueError:
        return None


def _coordinates(nodes) -> tuple[float | None, float | None]:
    lat = lon = None
    for n in nodes:
        if n.tag != "script":
            continue
        code = n.raw_text()
        if "initListingHistoryLazy" not in code:
            continue
        m = _LAT.search(code)
        if m:
            lat = _number(m.group(1))
        m = _LON.search(code)
        if m:
            lon = _number(m.group(1))
        if lat is not None and lon is not None:
            break
    return lat, lon


def _breadcrumbs(nodes) -> list[str]:
    crumbs = [
        n for n in nodes
        if "re__link-se" in n.classes and _in_breadcrumb(n)
    ]
    if crumbs:
        texts = [element_text(n) for n in crumbs]
        return [t for t in texts if t]
    for n in nodes:
        if n.tag != "script" or n.attrs.get("type") != "application/ld+json":
            continue
        try:
            data = json.loads(n.raw_text())
        except ValueError:
            continue
        if isinstance(data, dict) and data.get("@type") == "BreadcrumbList":
            items = data.get("itemListElement") or []
            if not isinstance(items, list):
                return []
            return [
                it["name"] if isinstance(it["name"], str) else json.dumps(it["name"], ensure_ascii=False)
                for it in items
                if isinstance(it, dict) and it.get("name") is not None
            ]
    return []


def _in_breadcrumb(node: _Node) -> bool:
    p = node.parent
    while p is not None:
        if "re__breadcrumb" in p.classes and "js__breadcrumb" in p.classes:
            return True
        p = p.parent
    return False


def parse_detail_page(html: str) -> dict:
    """Every field of a raw listing that a detail page holds."""
    root = parse_html(html)
    nodes = list(root.iter())
    container = _first(nodes, lambda n: n.attrs.get("id") == "product-detail-web")
    if container is None:
        return {"has_container": False}
    inner = list(container.iter())
    lat, lon = _coordinates(nodes)
    items = []
    for item in (n for n in inner if "re__pr-short-info-item" in n.classes):
        sub = list(item.iter())
        items.append({
            part: element_text(_first(sub, _has_class(part))) for part in ("title", "value", "ext")
        })
    specs: dict[str, str] = {}
    for item in inner:
        if "re__pr-specs-content-item" in item.classes and item.has_ancestor_class(
            "re__pr-other-info-display"
        ):
            sub = list(item.iter())
            key = element_text(_first(sub, _has_class("re__pr-specs-content-item-title")))
            value = element_text(_first(sub, _has_class("re__pr-specs-content-item-value")))
            if key and value:
                specs[key] = value
    images = [
        n.attrs.get("content")
        for n in nodes
        if n.tag == "meta" and n.attrs.get("property") == "og:image" and n.attrs.get("content")
    ]
    return {
        "has_container": True,
        "id": container.attrs.get("prid"),
        "title": element_text(_first(nodes, lambda n: n.tag == "h1" and "re__pr-title" in n.classes)),
        "short_address": element_text(_first(nodes, _has_class("re__pr-short-description"))),
        "description": element_text(_first(inner, _has_class("re__detail-content"))),
        "latitude": lat,
        "longitude": lon,
        "address_parts": _breadcrumbs(nodes),
        "main_info": items,
        "other_info": [{"key": k, "value": v} for k, v in specs.items()],
        "image_urls": images,
    }


# Class of the anchors that link a search result to its listing.
PRODUCT_LINK_CLASS = "js__product-link-for-product-id"


def parse_search_page(html: str, link_class: str = PRODUCT_LINK_CLASS) -> dict:
    """Listing links of a search page: (pos, href) of non-empty hrefs and the
    number of link anchors (empty ones included)."""
    root = parse_html(html)
    anchors = [n for n in root.iter() if n.tag == "a" and link_class in n.classes]
    links = [
        {"pos": i, "href": a.attrs.get("href")}
        for i, a in enumerate(anchors, 1)
        if a.attrs.get("href")
    ]
    return {"n_anchors": len(anchors), "links": links}


# --- Spark side -----------------------------------------------------------------------

DETAIL_FIELDS = T.StructType(
    [
        T.StructField("has_container", T.BooleanType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("short_address", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("address_parts", T.ArrayType(T.StringType())),
        T.StructField("main_info", T.ArrayType(SUMMARY_ITEM)),
        T.StructField(
            "other_info",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField("image_urls", T.ArrayType(T.StringType())),
    ]
)


#: Pages whose text and fields a worker holds at once.
PAGES_AT_ONCE = 100


def _parsed_batches(parse: Callable[[str | None], dict], fields: T.StructType, kept: list[str]):
    """A function over Arrow batches with an ``html`` column: the columns ``kept``, then the parsed ``fields``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_type(fields)
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                some = batch.slice(start, PAGES_AT_ONCE)
                parsed = pa.array((parse(html.as_py()) for html in some["html"]), kind)
                yield pa.RecordBatch.from_arrays([some[name] for name in kept] + parsed.flatten(), [*kept, *fields.names])

    return run


def parse_detail_pages(pages: DataFrame) -> DataFrame:
    """Parse (url, html, fetched_at) detail pages.

    One row per page with ``has_container`` and the listing fields (NULL
    or empty when the page has no detail container); ``other_info`` is a
    map holding the last value of each key.
    """
    schema = T.StructType(
        [
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", pages.schema["fetched_at"].dataType),
        ]
        + DETAIL_FIELDS.fields
    )
    ship_package(pages.sparkSession)
    parse = _parsed_batches(parse_detail_page, DETAIL_FIELDS, ["url", "fetched_at"])
    parsed = pages.select("url", "html", "fetched_at").mapInArrow(parse, schema)
    return parsed.withColumn("other_info", F.map_from_entries("other_info"))


def _search_batches(link_class: str, kept: list[str]):
    return _parsed_batches(lambda html: parse_search_page(html, link_class), T.StructType(SEARCH_FIELDS.fields[3:]), kept)


SEARCH_FIELDS = T.StructType(
    [
        T.StructField("search_url", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("n_anchors", T.IntegerType()),
        T.StructField(
            "links",
            T.ArrayType(
                T.StructType(
                    [T.StructField("pos", T.IntegerType()), T.StructField("href", T.StringType())]
                )
            ),
        ),
    ]
)

_PARSED_BY_DIGEST = T.StructType(
    [
        T.StructField("search_url", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("html_sha", T.StringType()),
    ]
    + SEARCH_FIELDS.fields[3:]
)
_PAGE = ["search_url", "page_no"]


def parse_search_pages(pages: DataFrame, link_class: str = PRODUCT_LINK_CLASS) -> DataFrame:
    """Parse search pages; identical repeated rows count once.

    Returns (search_url, page_no, version, n_anchors, links).  Different
    stored versions of one page are numbered from 0 in binary order of
    their HTML.  Each row is parsed where it lies (no HTML is shuffled) and
    repeats are merged by an HTML digest; only pages stored in more than
    one version are read again to order their versions.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(
        "search_url",
        F.col("page_no").cast("int").alias("page_no"),
        F.sha2(F.col("html"), 256).alias("html_sha"),
        "html",
    )
    parse = _search_batches(link_class, [*_PAGE, "html_sha"])
    parsed = rows.mapInArrow(parse, _PARSED_BY_DIGEST).dropDuplicates(
        [*_PAGE, "html_sha"]
    )
    versions = (
        rows.select(*_PAGE, "html_sha").distinct()
        .groupBy(*_PAGE).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*_PAGE)
    )
    # Pages in several versions are few; the HTML of those alone is read again.
    order = (
        rows.join(checked_broadcast(versions), _PAGE, "left_semi")
        .select(*_PAGE, "html_sha", "html")
        .dropDuplicates([*_PAGE, "html_sha"])
        .withColumn("version", F.dense_rank().over(Window.partitionBy(*_PAGE).orderBy("html")) - 1)
        .drop("html")
    )
    return (
        parsed.join(order, [*_PAGE, "html_sha"], "left")
        .select(*_PAGE, F.coalesce(F.col("version"), F.lit(0)).cast("int").alias("version"),
                "n_anchors", "links")
    )


PARSED_SEARCH_ROWS = T.StructType(
    [
        T.StructField("search_url", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
    + SEARCH_FIELDS.fields[3:]
)


def parse_search_pages_with_html(pages: DataFrame,
                                 link_class: str = PRODUCT_LINK_CLASS) -> DataFrame:
    """Parse every (search_url, page_no, html) row as it comes, keeping the HTML.

    Repeats are not merged here; a caller that gathers pages over time
    merges them once all are known.
    """
    ship_package(pages.sparkSession)
    rows = pages.select("search_url", F.col("page_no").cast("int").alias("page_no"), "html")
    return rows.mapInArrow(_search_batches(link_class, [*_PAGE, "html"]), PARSED_SEARCH_ROWS)


def site_root(url) -> F.Column:
    """Scheme and host of a URL, e.g. "https://host.example"."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
