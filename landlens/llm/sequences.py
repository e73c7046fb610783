"""Token ids as equal-length sequences in Arrow stream files.

A token file holds record batches of two fixed-size-list columns: ``tokens``,
and ``mask``, which is false on the padding at the end of the file.  The columns
are uncompressed, so a memory-mapped file gives any sequence without a copy.  A
second file beside it lists the documents: id, start and number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landlens.llm.files import new_file, one_task_each
from landlens.llm.tokens import ID_TYPE, encoder, read_vocabulary
from landlens.session import fresh_dir, ship_package
from landlens.sources.tables import load

#: Sequences in a record batch.
BATCH_SEQUENCES = 128

#: A file ends after the document that takes it to this many tokens.
FILE_TOKENS = 64_000_000

MANIFEST = T.StructType(
    [T.StructField("task", T.IntegerType()), T.StructField("nth", T.IntegerType())]
    + [T.StructField(n, T.StringType()) for n in ("tokens_file", "documents_file")]
    + [T.StructField("n_tokens", T.LongType())]
)


class SequenceWriter:
    """Cuts one stream of token ids into sequences and writes them batch by batch."""

    def __init__(self, stream, length: int, id_type: np.dtype):
        self._length, self._type = length, id_type
        self.schema = pa.schema(
            [("tokens", pa.list_(pa.from_numpy_dtype(id_type), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self._writer = pa.ipc.new_stream(stream, self.schema)
        self._waiting: list[np.ndarray] = []
        self._count = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self._type))
        self._count += len(ids)
        full = BATCH_SEQUENCES * self._length  # all batches but the last, so that positions give the batch
        if self._count >= full:
            self._write(self._count // full * full)

    def close(self) -> None:
        if self._count:
            self._write(self._count)
        self._writer.close()

    def _write(self, count: int) -> None:
        ids = np.concatenate(self._waiting)
        self._waiting, self._count = [ids[count:].copy()], len(ids) - count
        padded = np.zeros(-(-count // self._length) * self._length, self._type)
        padded[:count] = ids[:count]
        step = BATCH_SEQUENCES * self._length
        for at in range(0, len(padded), step):
            tokens = padded[at : at + step]
            mask = np.arange(at, at + len(tokens)) < count
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (tokens, mask)]
            self._writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))


class SequenceFile:
    """Random access to the sequences of a token file; local files are mapped, not read."""

    def __init__(self, uri: str):
        files, path = FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(files, LocalFileSystem) else files.open_input_file(path)
        self._batches = list(pa.ipc.open_stream(source))
        self._length = self._batches[0].schema.field("tokens").type.list_size if self._batches else 1

    def __len__(self) -> int:
        return sum(batch.num_rows for batch in self._batches)

    def __getitem__(self, nth: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens and the mask of a sequence; the tokens are a view of the file."""
        batch, row = divmod(nth, BATCH_SEQUENCES)
        tokens, mask = (self._batches[batch].column(n)[row].values for n in ("tokens", "mask"))
        return tokens.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def span(self, start: int, count: int) -> np.ndarray:
        """Tokens from position ``start`` of the file on, across sequences."""
        step, parts, stop = BATCH_SEQUENCES * self._length, [], start + count
        while start < stop:
            batch, at = divmod(start, step)
            values = self._batches[batch].column("tokens").flatten()
            parts.append(values.slice(at, stop - start).to_numpy())
            start += len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, ID_TYPE)


def write_sequences(
    documents: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize documents and write their ids in ascending order of the document id.

    Each document's ids end with ``end_id``; documents follow each other without
    padding, which only the end of a file has.  A null or empty text is its end
    id alone, null ids come first, rows with equal ids follow each other, an
    empty table gives a manifest without files, and other columns are ignored.
    ``folder`` must be new and shared by all executors.
    """
    ship_package(documents.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(vocabulary)
        id_type = np.dtype("<u2") if max(ids_of.vocabulary_size, end_id + 1) <= 1 << 16 else ID_TYPE
        end, task, nth = np.array([end_id], ID_TYPE), TaskContext.get().partitionId(), 0
        rows = (batch.slice(at, 2048) for batch in batches for at in range(0, batch.num_rows, 2048))
        some = next(rows, None)
        while some is not None:
            with ExitStack() as stack:
                stream, tokens_file = stack.enter_context(new_file(folder, f"{task:06}-{nth:04}.tokens.arrow"))
                listing, documents_file = stack.enter_context(new_file(folder, f"{task:06}-{nth:04}.documents.arrow"))
                writer = SequenceWriter(stream, length, id_type)
                schema = pa.schema([("id", some.column(0).type), ("start", pa.int64()), ("n_tokens", pa.int64())])
                index = stack.enter_context(pa.ipc.new_stream(listing, schema))
                total = 0
                while some is not None and total < FILE_TOKENS:
                    found = [np.append(np.frombuffer(x, ID_TYPE), end) for x in ids_of.encode(some.column(1))]
                    counts = np.array([len(x) for x in found], np.int64)
                    starts = total + np.cumsum(counts) - counts
                    for ids in found:
                        writer.add(ids)
                    index.write_batch(pa.RecordBatch.from_arrays([some.column(0), pa.array(starts), pa.array(counts)], schema=schema))
                    total += int(counts.sum())
                    some = next(rows, None)
                writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"task": task, "nth": nth, "tokens_file": tokens_file, "documents_file": documents_file, "n_tokens": total}],
                schema=pa.schema([("task", pa.int32()), ("nth", pa.int32()), ("tokens_file", pa.string()), ("documents_file", pa.string()), ("n_tokens", pa.int64())]),
            )
            nth += 1

    (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(write, MANIFEST)
        .write.parquet(f"{folder}/manifest")
    )


def read_sequences(spark: SparkSession, folder: str, id_type: T.DataType | None = None) -> DataFrame:
    """The documents of a folder written by ``write_sequences``, from its files.

    Returns ``doc_id``, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``token_ids``, little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row a file, of up to FILE_TOKENS tokens: small enough for one window.
    before = Window.orderBy("task", "nth").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    schema = T.StructType(
        [T.StructField("doc_id", id_type or T.LongType())]
        + [T.StructField(n, T.LongType()) for n in ("start", "n_tokens")]
        + [T.StructField("token_ids", T.BinaryType())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            sequences = SequenceFile(file["tokens_file"])
            files, path = FileSystem.from_uri(file["documents_file"])
            with files.open_input_file(path) as source:
                for some in pa.ipc.open_stream(source):
                    starts, counts = some.column("start"), some.column("n_tokens")
                    ids = [
                        sequences.span(start, count).astype(ID_TYPE).tobytes()
                        for start, count in zip(starts.to_pylist(), counts.to_pylist())
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [some.column("id"), pa.array(starts.to_numpy() + file["before"]), counts, pa.array(ids, pa.binary())],
                        names=schema.names,
                    )

    return one_task_each(placed.select("tokens_file", "documents_file", "before")).mapInArrow(read, schema)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to sequence files and read them back; one row a document, with a checksum."""
    documents = load(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "sequences")
    write_sequences(documents, folder, read_vocabulary("byte_bpe_50k.json"), end_id=0)
    stored = read_sequences(spark, folder, documents.schema["doc_id"].dataType)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
