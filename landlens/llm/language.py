"""Language of a text: known words first, then character n-grams of unseen ones."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm.files import stored
from landlens.llm.memory import release_memory
from landlens.operators.joins import checked_broadcast
from landlens.session import ship_package
from landlens.sources.tables import load

#: Labelled rows to learn from, about so many per language.
SAMPLE_ROWS = 2_000

#: Words, and n-grams of each length, that a model keeps: those seen most often.
MODEL_ENTRIES = 60_000

LONGEST = 5
UNKNOWN = "und"

_WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> Counter:
    """Lower-case words of a text and how often each occurs."""
    words = Counter(_WORDS.findall(text.lower())) if text else Counter()
    return words if any(c.isalpha() for word in words for c in word) else Counter()


def ngrams(word: str, length: int) -> list[str]:
    """The n-grams of a word between two blanks."""
    padded = f" {word} "
    return [padded[i : i + length] for i in range(len(padded) - length + 1)]


def gram_counts(seen: Counter) -> Iterator[pa.RecordBatch]:
    """How often each word and n-gram occurs by language, from the counts of (language, word).

    Each batch holds one length: the n-grams of all lengths together take several times the memory.
    """
    for length in range(LONGEST + 1):
        grams: Counter = Counter()
        for (lang, word), n in seen.items():
            for gram in ngrams(word, length) if length else [word]:
                grams[lang, gram] += n
        langs, texts = zip(*grams) if grams else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array([length] * len(grams), pa.int32()), pa.array(texts, pa.string()), pa.array(grams.values(), pa.int64())],
            names=["lang", "length", "gram", "n"],
        )


class LanguageModel:
    """Log frequencies by language. ``counts`` maps (length, gram) to a count per language; length 0 is a word."""

    def __init__(self, languages: list[str], counts: dict[tuple[int, str], list[int]]):
        self.languages = languages
        self._rows: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
        for row, (length, gram) in enumerate(counts):
            self._rows[length][gram] = row
        self._words = self._rows[0]
        table = np.array(list(counts.values()), np.float64).reshape(-1, len(languages))
        lengths = np.array([length for length, _ in counts], np.int64)
        for length in range(LONGEST + 1):
            own = lengths == length
            table[own] = np.log((table[own] + 0.5) / (table[own].sum(axis=0) + 0.5 * max(1, own.sum())))
        self._table = table
        self._unseen: dict[str, np.ndarray] = {}

    def word(self, word: str) -> np.ndarray:
        """Log frequency of a word by language, or the mean of its longest known n-grams."""
        if (row := self._words.get(word)) is not None:
            return self._table[row]
        if (found := self._unseen.get(word)) is None:
            found = np.zeros(len(self.languages))
            for length in range(LONGEST, 0, -1):
                rows = [r for gram in ngrams(word, length) if (r := self._rows[length].get(gram)) is not None]
                if rows:
                    found = self._table[rows].mean(axis=0)
                    break
            if len(self._unseen) > 50_000:
                self._unseen.clear()
            self._unseen[word] = found
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = words_of(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        rows = np.array([self._words.get(word, -1) for word in words])
        times = np.array(list(words.values()), np.float64)
        known = rows >= 0
        scores = times[known] @ self._table[rows[known]]
        if not known.all():
            scores = scores + sum(n * self.word(word) for word, n in words.items() if word not in self._words)
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def train(labelled: DataFrame, key: str, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from about ``SAMPLE_ROWS`` rows of each language, chosen by a hash of ``key``.

    Rows without text or language teach nothing; with none left, the model
    answers ``und`` to everything.  The driver gets the model alone, whose size
    ``MODEL_ENTRIES`` bounds.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(
        F.col(key).cast("string").alias("key"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).filter("text is not null and lang is not null")
    share = stored(rows.groupBy("lang").agg((SAMPLE_ROWS / F.count("*")).alias("share")), "language-shares")
    sample = rows.join(checked_broadcast(share), "lang").filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < 1_000_000 * F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        release_memory()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word, n in words_of(text).items():
                    seen[lang, word] += n
            if len(seen) > 200_000:
                yield from gram_counts(seen)
                seen.clear()
        yield from gram_counts(seen)
        seen.clear()
        release_memory()

    counts = stored(
        # The sample is small, but may come from few files, so it is dealt to all cores.
        sample.select("lang", "text").repartition(labelled.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(count, "lang string, length int, gram string, n long")
        .groupBy("length", "gram", "lang")
        .agg(F.sum("n").alias("n")),
        "language-counts",
    )
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    by_gram = counts.groupBy("length", "gram").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang")
    )
    model: dict[tuple[int, str], list[int]] = {}
    for length in range(LONGEST + 1):
        most = by_gram.filter(F.col("length") == length).orderBy(F.desc("total"), "gram").limit(MODEL_ENTRIES)
        for row in most.toLocalIterator():
            model[length, row.gram] = [row.by_lang.get(lang, 0) for lang in languages]
    return LanguageModel(languages, model)


def detect(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a text, which is read whole.

    Null texts and texts without a letter are ``und`` with score 0; equally
    likely languages resolve to the first by code point.
    """
    sent = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        # Only one text at a time is held as a Python string.
        languages, scores = zip(*(sent.value.predict(text.as_py()) for text in texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double")(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that has not seen a quarter of them."""
    documents = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(documents.filter(~held_out), "doc_id")
    found = documents.select("doc_id", held_out.alias("held_out"), detect(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
