"""Packing, token files, personal data, languages and mixing, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landlens.llm import language, memory, mixing, packing, pii, sequences
from landlens.llm.tokens import ID_TYPE, Encoder, read_vocabulary
from landlens.session import fresh_dir

TEXTS = [None, "", " ", "Hello  world\n\nagain", "tab\tand\u00a0space <|endoftext|>", "naïve 😀 đất " * 50, "a <|endoftext|> b", "don't (stop), he said: \"no!\" ... ok?no;yes", "long text, " * 9000, "x" * 5000, "same", "same"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(None if i == 10 else i, text, 1, "extra") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int, token_ids string")


def plain_ids(name: str, end: int) -> list[bytes]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], ID_TYPE).tobytes() for t in TEXTS]


def test_packed_pieces_hold_every_id_once(documents):
    ids = plain_ids("word_bpe_49k.json", 1)
    pieces = packing.pack_documents(documents, read_vocabulary("word_bpe_49k.json"), end_id=1).collect()
    texts: dict = {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(p.token_ids) == 4 * p.length
        texts[p.doc_id] = texts.get(p.doc_id, b"") + bytes(p.token_ids)
    assert texts == {None if i == 10 else i: x for i, x in enumerate(ids)}
    filled: Counter = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(n == 2048 or n < 2048 and n & (n - 1) == 0 for n in filled.values())
    assert packing.pack_documents(documents.limit(0), read_vocabulary("word_bpe_49k.json"), end_id=1).count() == 0


def test_costs_are_balanced():
    lengths = np.random.default_rng(1).integers(1, 700, 3000)
    pieces = packing.pack_lengths(lengths, 2048)
    cost = np.bincount(pieces[:, 3], packing.attention_cost(pieces[:, 2]))[: int(lengths.sum()) // 2048]
    assert cost.max() < 1.2 * cost.min()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_any_text_are_the_library_s(name):
    parts = ["a", "Foo", "é", "ế", "'s", "'", " ", "  ", "\n", "\t", "\xa0", "\u3000", ".", ",", "!", "?", ";", "-", "12", "…", "<|endoftext|>", "<|", "漢", "😀", "\u0301"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(15))) for _ in range(5000)] + [None, "", "long, " * 50_000]
    plain = Tokenizer.from_str(read_vocabulary(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert Encoder(read_vocabulary(name)).encode(pa.array(["left out", *texts]).slice(1)) == [np.array(e.ids, ID_TYPE).tobytes() for e in plain]


def test_token_files_round_trip(spark, documents):
    folder = fresh_dir(spark, "sequences")
    # Short sequences, so that the long text spans several batches.
    sequences.write_sequences(documents, folder, read_vocabulary("byte_bpe_50k.json"), end_id=0, length=16)
    rows = sorted(sequences.read_sequences(spark, folder).collect(), key=lambda r: r.start)
    ids = plain_ids("byte_bpe_50k.json", 0)
    assert [r.doc_id for r in rows] == [None, *range(10), 11]
    assert [bytes(r.token_ids) for r in rows] == [ids[10], *ids[:10], ids[11]]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    empty = fresh_dir(spark, "sequences")
    sequences.write_sequences(documents.limit(0), empty, read_vocabulary("byte_bpe_50k.json"), end_id=0)
    assert sequences.read_sequences(spark, empty).count() == 0


#: Made-up personal data, some of it damaged on purpose.
PERSONAL = [
    None, "", "write to a.b@c.example.com, x@y and @z.com or p@q.r@s.t", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 0001.2.3.4",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 5", "call +1 (555) 010-9999 or +12 or +1234567890123456",
    "😀 mail ü@b.co +44 20 7946 0000\n4111 1111 1111 1111", "IBAN GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "1" * 20000, "a." * 20000,
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in BASE.items():
        # The plain email pattern takes quadratic time on a long run without an @.
        for m in re.finditer(pattern, text or "") if kind != "email" or "@" in (text or "") else ():
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_personal_data_equals_plain_patterns(spark):
    rows = [(i, text, "kept") for i, text in enumerate(PERSONAL)]
    found = pii.with_spans(spark.createDataFrame(rows, "doc_id long, text string, ip string"))
    found = found.withColumn("clean", pii.redacted(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in BASE] == plain_spans(row.text), row.text
        assert row.ip == "kept"
    assert found[6].clean == "😀 mail ü[EMAIL] [PHONE]" or "4111" not in found[6].clean
    assert [(s.start, s.end) for s in found[7].spans if s.kind == "iban"] == [(5, 32)]
    assert found[0].clean is None and found[1].clean == ""


def test_account_numbers_end_where_their_country_ends_them(spark):
    """Specimen account numbers of no real account, with made-up text around them."""
    spain, austria, belgium, norway = "ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68 5390 0754 7034", "NO93 8601 1117 947"
    texts = {
        f"{spain} BIC CAIXESBB": [spain], f"to {austria} SWIFT or {belgium} 100 EUR": [austria, belgium], f"{spain} {austria} IBAN {belgium} {norway} NOK": [spain, austria, belgium, norway],
        f"REF AB12 CDEF 1234 {spain}": [spain], f"{spain}7 and {spain[:-1]}3": [],
    }
    rows = [(i, text) for i, text in enumerate(texts)]
    found = pii.with_spans(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[r.text[s.start : s.end] for s in r.spans if s.kind == "iban"] for r in found] == list(texts.values())


def test_language_of_unseen_texts(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the house and the garden", "en"), ("das Haus und der Garten", "de"), (None, "en"), ("who", None)] * 5)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id")
    asked = spark.createDataFrame([("the gardens",), ("Häuser und Gärten",), (None,), ("",), ("12 !?",)], "text string")
    found = asked.select(language.detect(spark, model, F.col("text")).alias("f")).select("f.*").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)


def test_mixing_meets_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 23), "abc"[i % 3] if i % 50 else None) for i in range(900)] + [(901, None, "a"), (902, "one", "tiny")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = mixing.sized_documents(documents)
    plan = mixing.plan_mix(sized).occurrences(sized).selectExpr("*", "size * size(mix_shards) as taken")
    sources = plan.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()
    total = sum(r["size"] for r in sources)
    assert abs(sum(r.target for r in sources) - total) < 1e-6 * total
    for r in sources:
        assert r.taken <= r.target + 1e-6 and r.taken >= r.target - 25 and r.target <= 3 * r["size"]
    once, again = (Counter(r.doc_id for r in mixing.mix(documents).collect()) for _ in range(2))
    assert once == again and max(once.values()) <= 3
    assert mixing.mix(documents.limit(0)).count() == 0
    clashing = documents.withColumns({name: F.lit(1) for name in ("part", "target", "source_size", "shards", "mix_shards", "copy", "row")})
    mixed = mixing.mix(clashing)
    assert mixed.columns == clashing.columns and Counter(r.doc_id for r in mixed.collect()) == once


def test_digest_column_of_spans(spark):
    spans = spark.createDataFrame([(1, "a@b.co")], "doc_id long, text string").transform(pii.with_spans)
    assert spans.select(F.sha2(pii.listed(F.col("spans")), 256)).first()[0] == hashlib.sha256(b"email:0:6").hexdigest()


def test_language_counts_come_one_length_at_a_time():
    batches = [batch.to_pylist() for batch in language.gram_counts(Counter({("vi", "ao"): 2, ("en", "a"): 1}))]
    assert [{row["length"] for row in rows} for rows in batches] == [{0}, {1}, {2}, {3}, {4}, set()]
    assert {(row["lang"], row["gram"]): row["n"] for row in batches[2]} == {
        ("vi", " a"): 2, ("vi", "ao"): 2, ("vi", "o "): 2, ("en", " a"): 1, ("en", "a "): 1
    }


def test_a_worker_drops_what_it_keeps_when_memory_is_needed():
    built = []
    keep = memory.kept_by_worker(lambda name: built.append(name))
    for _ in range(2):
        keep("table")
    assert built == ["table"]
    memory.release_memory()
    keep("table")
    assert built == ["table", "table"]


def test_a_task_gives_memory_back_before_and_after():
    built = []
    kept = memory.kept_by_worker(lambda: built.append("large"))
    kept()
    task = memory.returning_memory(lambda batches: (kept() or batch for batch in batches))
    assert list(task(iter([1, 2]))) == [1, 2] and len(built) == 2
    kept()
    assert len(built) == 3


def test_a_task_can_keep_what_later_tasks_need():
    built = []
    kept = memory.kept_by_worker(lambda: built.append("vocabulary"))
    task = memory.returning_memory(lambda batches: (kept() or batch for batch in batches), keep=True)
    assert list(task(iter([1]))) == list(task(iter([1]))) == [1] and built == ["vocabulary"]


def test_the_tokenizer_gets_a_bounded_number_of_pieces_at_once():
    encoder = Encoder(read_vocabulary("word_bpe_49k.json"))
    library, sizes = encoder._tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    encoder._tokenizer = Watched()
    text = " ".join(map(str, range(25_000)))
    assert encoder.encode(pa.array([text])) == [np.array(library.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()]
    assert sum(sizes) == 25_000 and max(sizes) <= 10_000
