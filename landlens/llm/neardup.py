"""Near-duplicate documents by b-bit MinHash, confirmed on full sets of word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from landlens.llm.components import connected_components
from landlens.llm.files import stored
from landlens.llm.memory import returning_memory
from landlens.operators.joins import checked_broadcast
from landlens.session import ship_package
from landlens.sources.tables import load

SHINGLE_WORDS = 5
SIMILARITY = 0.75

#: Bands of four minima: two texts of similarity 0.75 share a band but for 5 in a million.
BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS

#: Low bits kept of each minimum, as bit planes of MINIMA / 64 words each.
BITS = 4
PLANE_WORDS = MINIMA // 64

#: At the limit the estimate's standard error is 0.04: of such pairs, less than one in a million falls this far below.
MARGIN = 0.2

#: Shingles are put in order by how often their bucket of hashes occurs; any order gives the same links.
BUCKET_BITS = 20

#: Rounds in which the members of a band meet the band's most connected text alone.
STAR_ROUNDS = 2

_ODD = np.random.default_rng(20_240).integers(0, 1 << 63, MINIMA + 16, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _ODD[:MINIMA, None]
_PLACES = _ODD[MINIMA:]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the distinct five-word shingles of a text, ascending.

    A-Z count as lower case and ASCII white space parts words.  A shorter text is
    one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for place in range(width):
        total += _mixed(hashes[place : place + count] + np.uint64(place)) * _PLACES[place]
    return np.unique(_mixed(total))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of MINIMA hash functions over a set."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1024):
        np.minimum(least, (hashes[at : at + 1024] * _FACTORS).min(axis=1), out=least)
    return least >> np.uint64(32)


def signature(least: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, plane by plane, in signed 64-bit words."""
    planes = (least[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8), axis=1).view(np.int64).ravel()


def band_keys(least: np.ndarray) -> np.ndarray:
    """One hash for each band of minima, different between bands."""
    rows = _mixed(least.reshape(BANDS, ROWS) * _PLACES[8 : 8 + ROWS]).sum(axis=1, dtype=np.uint64)
    return _mixed(rows + np.arange(BANDS, dtype=np.uint64) * _PLACES[15]).view(np.int64)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two signatures: the share of equal minima, less those equal by chance."""
    apart = F.lit(0)
    for word in range(PLANE_WORDS):
        differs = None
        for plane in range(BITS):
            bits = a[plane * PLANE_WORDS + word].bitwiseXOR(b[plane * PLANE_WORDS + word])
            differs = bits if differs is None else differs.bitwiseOR(bits)
        apart = apart + F.bit_count(differs)
    chance = 1 / (1 << BITS)
    return (1 - apart / MINIMA - chance) / (1 - chance)


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``digest`` of its set, ``bands`` and ``signature`` (null for empty sets)."""
    ship_package(documents.sparkSession)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                sizes, digests, bands, signatures = [], [], [], []
                for text in some.column(1).to_pylist():
                    found = shingles(text)
                    sizes.append(len(found))
                    least = minima(found) if len(found) else None
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    bands.append(None if least is None else band_keys(least))
                    signatures.append(None if least is None else signature(least))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "bands", "signature"],
                )

    return documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        returning_memory(prints), "doc_id long, n_shingles long, digest binary, bands array<long>, signature array<long>"
    )


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full shingle sets are similar enough.

    ``b`` may be the same text in very many pairs; its set is built anew only
    when the text changes from one row to the next.  An id may have several texts.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for row in range(batch.num_rows):
                text = batch.column(3)[row].as_py()
                if text != last:
                    last, other = text, shingles(text)
                own = shingles(batch.column(2)[row].as_py())
                both = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(both >= SIMILARITY * (len(own) + len(other) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    of = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    joined = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(returning_memory(check), "a long, b long")


def link_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that chains of links join.

    Two documents are linked if their shingle sets have a similarity of at least
    ``SIMILARITY``.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable) and ``kept`` (true for that document).

    Documents with equal sets are one text from the start.  Texts that share a
    band are candidates.  First every text of a band meets only the one that
    shares the most bands with others, usually the original of its copies, and
    confirmed links are joined to components.  Texts of a band that are
    still in different components become pairs only if they also share one of
    their rarest shingles, which similar sets always do (``rare_shingles``), so
    a passage that very many texts quote makes no pairs and no link is missed.

    Null and empty texts have no shingles and link with nothing.  A row with a
    null id is kept, with a null component, and links nothing.  Rows that repeat
    an id belong together, whatever their texts.  An empty table gives no rows;
    other columns are ignored.
    """
    prints = stored(fingerprints(documents, id_column, text_column), "fingerprints")
    sets = prints.filter("digest is not null and doc_id is not null")
    first = F.min(F.struct("doc_id", "bands", "signature", "n_shingles")).alias("first")
    texts = stored(sets.groupBy("digest").agg(first).select("digest", "first.*"), "distinct-texts")
    copies = sets.select(F.col("doc_id").alias("a"), "digest").join(texts.select("digest", F.col("doc_id").alias("b")), "digest")
    links = copies.filter("a <> b").select("a", "b")

    banded = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    members = stored(banded.join(shared, "band"), "band-members")
    weights = members.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    wanted = stored(weights.select(F.col("doc_id").alias("_id")), "candidate-ids")
    plain = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    bodies = plain.join(checked_broadcast(wanted, 1_000_000), F.col("doc_id") == F.col("_id")).drop("_id")
    bodies = stored(bodies, "candidate-texts")
    members = members.join(weights, "doc_id").select("band", "doc_id", "weight", F.col("doc_id").alias("component"))

    members = stored(members, "band-members")
    for _ in range(STAR_ROUNDS):
        centre = members.groupBy("band").agg(F.max(F.struct("weight", -F.col("doc_id"), "component")).alias("centre"))
        centre = centre.select("band", (-F.col("centre.col2")).alias("b"), F.col("centre.component").alias("of_b"))
        met = members.join(centre, "band").filter("doc_id <> b")
        pairs = met.filter("component <> of_b").select(F.col("doc_id").alias("a"), "b").distinct()
        links = stored(links.unionByName(confirmed(_likely(pairs, texts), bodies)), "links")
        links = components = connected_components(links).select(F.col("node").alias("a"), F.col("component").alias("b"))
        members = stored(_still_apart(met.select("band", "doc_id", "weight"), components), "band-members")
        if members.isEmpty():
            break
    else:
        pairs = _likely(_rare_pairs(members, bodies), texts)
        links = stored(links.unionByName(confirmed(pairs, bodies)), "links")
        components = connected_components(links).select(F.col("node").alias("a"), F.col("component").alias("b"))

    found = prints.select("doc_id", "n_shingles").join(components.withColumnRenamed("a", "doc_id"), "doc_id", "left")
    component = F.coalesce("b", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _still_apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of those bands that hold several components."""
    own = members.join(components.withColumnRenamed("a", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("b", "doc_id"))
    bands = own.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return own.select("band", "doc_id", "weight", "component").join(bands.select("band"), "band")


def _likely(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose signatures allow the similarity that is asked for."""
    of = lambda name: texts.select(F.col("doc_id").alias(name), F.col("signature").alias(f"signature_{name}"))
    estimate = estimated_similarity(F.col("signature_a"), F.col("signature_b"))
    return pairs.join(of("a"), "a").join(of("b"), "b").filter(estimate >= SIMILARITY - MARGIN).select("a", "b").distinct()


def rare_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text: ``doc_id``, ``component``, ``size`` of its set, ``shingle``, ``rest``.

    ``rest`` is how many of the set's shingles are as frequent or more, itself included.

    Similar sets share at least ``SIMILARITY`` of the larger one.  So if each set
    leaves out a little less than that share, the most frequent ones, one common
    shingle is still left in both.  ``texts`` has ``doc_id``, ``component`` and ``text``.
    """
    shift = np.uint64(64 - BUCKET_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, shingles(text.as_py()) >> shift, 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["bucket", "n"])

    buckets = texts.select("text").mapInArrow(returning_memory(count), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << BUCKET_BITS, np.int64)
    frequency[buckets["bucket"].to_numpy()] = buckets["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(2)):
                found = shingles(text.as_py())
                left = len(found) - int(np.ceil(SIMILARITY * len(found))) + 1
                first = found[np.argsort(frequency[found >> shift], kind="stable")[:left]]
                same = lambda value: pa.array(np.full(len(first), value, np.int64))
                columns = [same(batch.column(0)[row].as_py()), same(batch.column(1)[row].as_py()), same(len(found))]
                columns += [pa.array(first.view(np.int64)), pa.array(len(found) - np.arange(len(first)))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "component", "size", "shingle", "rest"])

    return texts.select("doc_id", "component", "text").mapInArrow(
        returning_memory(rarest), "doc_id long, component long, size long, shingle long, rest long"
    )


def _rare_pairs(members: DataFrame, bodies: DataFrame) -> DataFrame:
    """Pairs of texts in different components that share a rare shingle and may be similar.

    The rarest shingle that two sets share leaves at most ``rest`` shingles that
    both can hold.  Copies with many changes of their own are told apart by that
    count, before any text is compared.
    """
    apart = stored(members.select("doc_id", "component").distinct().join(bodies, "doc_id"), "texts-apart")
    rare = stored(rare_shingles(apart), "rare-shingles")
    shared = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    rare = stored(rare.join(shared.select("shingle"), "shingle"), "rare-shingles")
    a, b = rare.alias("a"), rare.alias("b")
    met = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component"))
    met &= (1 + SIMILARITY) * F.least("a.rest", "b.rest") >= SIMILARITY * (F.col("a.size") + F.col("b.size"))
    return a.join(b, met).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that ``link_documents`` keeps, with all their columns.

    Of rows that repeat an id, the smallest stays.  Rows with a null id all stay.
    """
    linked = stored(link_documents(documents), "linked-documents")
    dropped = stored(linked.filter("not kept").select("doc_id").distinct(), "dropped-ids")
    repeated = stored(linked.filter("kept and doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    kept = documents.join(checked_broadcast(dropped, 1_000_000), "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept.select(*documents.columns)
    repeated = checked_broadcast(repeated, 1_000_000)
    least = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*documents.columns)).alias("least"))
    return kept.join(repeated, "doc_id", "left_anti").select(*documents.columns).unionByName(least.select("least.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents; one row a document."""
    return link_documents(load(spark, tables_dir, "documents"))
