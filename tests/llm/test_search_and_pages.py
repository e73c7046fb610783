"""Vector searches against brute force, URL rules, and the round trip of web archives."""

from __future__ import annotations

import numpy as np
import pytest

from landlens.llm import impacts, neighbours, urls, warc
from landlens.session import fresh_dir


@pytest.fixture(scope="module")
def vectors(tmp_path_factory, spark):
    """A tables folder of made-up vectors, with ties, a zero vector and damaged ones."""
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(1, 1500)]
    rows += [(i + 2000, v) for i, v in rows[:30]] + [(4000, [0.0] * 16), (4020, None), (4040, [None] + [1.0] * 15), (4060, [float("nan")] * 16)]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, {i: np.array(v) for i, v in rows[:-3]}


def best(stored: dict, query: int) -> list[tuple[int, float]]:
    scores = [(-float(v @ stored[query]), i) for i, v in stored.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:20]]


def by_query(frame) -> dict:
    found: dict = {}
    for r in frame.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_exact_search_equals_brute_force(spark, vectors):
    folder, stored = vectors
    whole = {i: np.floor(64 * v).astype(np.int64) for i, v in stored.items()}
    assert by_query(impacts.top_embeddings(spark, folder)) == {q: best(whole, q) for q in whole if q % 20 == 0}


def test_neighbours_reach_recall(spark, vectors):
    folder, stored = vectors
    stored = {i: v for i, v in stored.items() if v.any()}
    found = by_query(neighbours.nearest_embeddings(spark, folder))
    assert set(found) == {q for q in stored if q % 20 == 0}
    hits = sum(len({i for i, _ in best(stored, q)} & {i for i, _ in found[q]}) for q in found)
    assert hits >= 0.9 * 20 * len(found)
    assert all(abs(score - stored[q] @ stored[i]) < 1e-9 for q in found for i, score in found[q])


def test_url_rules(spark):
    cases = {
        "https://WWW.Example.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/english": ("example.com", "/english", "com/", "allow"),
        "x://b.net/es/1#f": ("b.net", "/es/1", "net/es/", "block"),
        "http://notcom/": ("notcom", "/", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, "other") for i, url in enumerate(cases)], "page_id long, url string, host string")
    found = urls.judge(pages).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(found, cases.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert urls.judge(pages.limit(0)).count() == 0


def test_urls_without_a_rule_follow_their_domain(spark):
    """Made-up domains, of which every other one is blocked, each with two folders that no rule names."""
    verdicts = {f"d{i}": ("allow", "block")[i % 2] for i in range(8)}
    rules = [(f"{domain}/f{folder}/", verdict) for domain, verdict in verdicts.items() for folder in range(6)]
    rows = [(i, f"http://h{i % 7}.d{i % 8}/f{i // 8 % 8}/{i}") for i in range(1280)]
    found = urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).filter("rule is null").collect()
    assert len(found) == 320
    assert all(r.verdict == verdicts[r.host.split(".")[1]] for r in found)


def test_url_statistics_count_every_labelled_url(spark, monkeypatch):
    monkeypatch.setattr(urls, "SAMPLE_URLS", 200)
    rows = [(f"http://a.b/{i % 500}/{i}", "a.b", f"/{i % 500}/{i}", float(i % 2)) for i in range(2000)]
    labelled = spark.createDataFrame(rows, "url string, host string, path string, label double")
    found = urls.learn(labelled)(labelled.drop("label").limit(500)).select("suffix_seen", "domain_seen").distinct().collect()
    assert [(round(np.expm1(r.suffix_seen)), round(np.expm1(r.domain_seen))) for r in found] == [(4, 2000)]


def test_archives_round_trip(spark):
    rows = [(3, "http://a/ é", "<p>đ</p>"), (1, None, "<p>đ</p>"), (2, "u", None), (4, "u\r\nX: y", ""), (5, "u", "x" * 100_000), (None, "u", "<p>đ</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = fresh_dir(spark, "warc")
    warc.write_archives(pages, folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None), None: ("revisit", 1),
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id].payload_digest == warc.payload_digest(payload) and found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload is None or bytes(found[page_id].payload) == payload
    empty = fresh_dir(spark, "warc")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0
