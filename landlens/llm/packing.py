"""Cost-balanced packing of documents into training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landlens.llm.memory import returning_memory
from landlens.llm.tokens import ID_TYPE, encoder, read_vocabulary
from landlens.session import ship_package
from landlens.sources.tables import load

#: Documents are packed in blocks of about so many tokens or documents, as they stream through a task.
BLOCK_TOKENS = 4_000_000
BLOCK_DOCUMENTS = 20_000

#: Attention cost of n tokens that attend to each other: n linear parts and n * n / SPAN.
SPAN = 4096


def attention_cost(tokens: np.ndarray) -> np.ndarray:
    """Linear plus quadratic cost of pieces of so many tokens."""
    tokens = np.asarray(tokens, np.float64)
    return tokens + tokens * tokens / SPAN


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack documents of the given lengths; one row (document, start, length, sequence, offset) a piece.

    Full-length cuts of long documents fill sequences alone.  What remains is
    assigned in descending order to the sequence of lowest cost with room for
    it.  The room equals the tokens exactly: the last sequences are as long as
    the powers of two that make up the rest, so no sequence needs padding.
    Documents that fit nowhere at the end are cut over the room that is left.
    """
    lengths = np.asarray(lengths, np.int64)
    whole, rest = np.divmod(lengths, capacity)
    owner = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack(
        [owner, nth * capacity, np.full(len(owner), capacity), np.arange(len(owner)), np.zeros(len(owner), np.int64)],
        axis=1,
    ).astype(np.int64)

    many, last = divmod(int(rest.sum()), capacity)
    short = [1 << bit for bit in reversed(range(last.bit_length())) if last >> bit & 1]
    room = np.array([capacity] * many + short, np.int64)
    used = np.zeros(len(room), np.int64)
    cost = np.zeros(len(room))
    pieces: list[tuple[int, int, int, int, int]] = []

    def place(document: int, start: int, length: int, sequence: int) -> None:
        pieces.append((document, start, length, len(owner) + sequence, int(used[sequence])))
        used[sequence] += length
        room[sequence] -= length
        cost[sequence] += attention_cost(length)

    unplaced = []
    for document in np.argsort(-rest, kind="stable"):
        length = int(rest[document])
        if not length:
            break
        fits = np.where(room >= length, cost, np.inf)
        sequence = int(fits.argmin())
        if fits[sequence] == np.inf:
            unplaced.append(document)
        else:
            place(document, int(whole[document]) * capacity, length, sequence)
    left = iter(np.argsort(-room, kind="stable"))
    sequence = next(left, -1)
    for document in unplaced:
        start, stop = int(whole[document]) * capacity, int(lengths[document])
        while start < stop:
            while not room[sequence]:
                sequence = next(left)
            length = min(stop - start, int(room[sequence]))
            place(document, start, length, sequence)
            start += length
    return np.concatenate([full, np.array(pieces, np.int64).reshape(-1, 5)])


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``doc_tokens`` (with the end id), ``sequence_id``,
    ``offset`` in that sequence, and ``token_ids`` as little-endian unsigned
    32-bit integers.  Every id lies in exactly one piece, offsets have no gaps,
    and each sequence is full or a power of two long.

    A null or empty text is a document of its end id alone.  Repeated rows and
    null ids are packed like others; an empty table gives no rows; other columns
    are ignored.  Tasks pack what they read, so nothing is shuffled, and a
    task that runs again gives the same sequences.
    """
    ship_package(documents.sparkSession)
    end = np.array([end_id], ID_TYPE).tobytes()
    key = documents.schema[id_column]
    schema = T.StructType(
        [T.StructField("doc_id", key.dataType)]
        + [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("token_ids", T.BinaryType())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        first = TaskContext.get().partitionId() << 33
        keys: list[pa.Array] = []
        ids: list[bytes] = []
        tokens = 0

        def packed() -> tuple[pa.RecordBatch, int]:
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            document, start, length, sequence, offset = pack_lengths(lengths, capacity).T
            parts = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(document, start, length)]
            key_of = pa.concat_arrays(keys).take(pa.array(document))
            columns = [start, length, lengths[document], first + sequence, offset]
            return pa.RecordBatch.from_arrays(
                [key_of, *map(pa.array, columns), pa.array(parts, pa.binary())], names=schema.names
            ), int(sequence.max()) + 1

        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                some = batch.slice(at, 2048)
                # A copy, as a slice would keep the texts of its batch in memory.
                keys.append(some.column(0).take(pa.array(range(some.num_rows))))
                encoded = [x + end for x in encode(some.column(1))]
                ids += encoded
                tokens += sum(map(len, encoded)) // 4
                if tokens >= BLOCK_TOKENS or len(ids) >= BLOCK_DOCUMENTS:
                    out, sequences = packed()
                    keys, ids, tokens = [], [], 0
                    yield out
                    first += sequences
        if ids:
            yield packed()[0]

    return documents.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(returning_memory(pack, keep=True), schema)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; one row a piece, with a checksum of its ids."""
    vocabulary = read_vocabulary("word_bpe_49k.json")
    pieces = pack_documents(load(spark, tables_dir, "documents"), vocabulary, end_id=1)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
