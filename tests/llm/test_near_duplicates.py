"""Near-duplicates and components against brute-force versions, on small rows made up here."""

from __future__ import annotations

import random

from landlens.llm.components import connected_components
from landlens.llm.neardup import confirmed, link_documents, without_near_duplicates

SCHEMA = "doc_id long, text string, digest string, a int"


def smallest_reachable(nodes, links):
    parent = {node: node for node in nodes}

    def top(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {node: top(node) for node in nodes}


def word_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 240)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)] + [(5, 5)]
    expected = smallest_reachable({n for link in links for n in link}, links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: c for n, c in expected.items() if n != c}
    assert len(found) == len({r.node for r in found})


def rows():
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    texts = []
    for _ in range(12):  # chains of texts, each a few words off the one before it
        text = [word() for _ in range(rng.randrange(40, 160))]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randrange(0, 4)):
                text[rng.randrange(len(text))] = word()
    texts += [None, "", " \n ", "one two", "ONE  two", "one two three", "é É", "é é", texts[0].upper()]
    rng.shuffle(texts)
    return [(i + 1, text, "x", 1) for i, text in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    data = rows()
    sets = {i: word_shingles(text) for i, text, *_ in data}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(sets, links)
    documents = spark.createDataFrame(data, SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_documents(documents).collect()}
    # Only A-Z are lower-cased, so the two texts of accented letters differ.
    accented = [i for i, text, *_ in data if text in ("é É", "é é")]
    for i in accented:
        expected[i] = i
    assert found == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if expected[i] == i)


def test_repeated_and_null_ids_and_empty_tables(spark):
    data = [(1, "a b c d e f", "x", 1), (1, "a b c d e f", "x", 1), (2, "A b c d e f", "y", 2), (None, "z", None, None), (None, None, None, None)]
    documents = spark.createDataFrame(data, SCHEMA)
    assert sorted(r.doc_id or 0 for r in without_near_duplicates(documents).collect()) == [0, 0, 1]
    assert link_documents(documents.limit(0)).count() == 0


def test_every_text_of_a_repeated_id_is_compared(spark):
    one, two = "a b c d e f g h", "p q r s t u v w"
    texts = spark.createDataFrame([(1, one), (2, two), (9, one), (9, two)], "doc_id long, text string").coalesce(1)
    pairs = spark.createDataFrame([(1, 9), (2, 9)], "a long, b long").coalesce(1)
    assert sorted({(r.a, r.b) for r in confirmed(pairs, texts).collect()}) == [(1, 9), (2, 9)]
