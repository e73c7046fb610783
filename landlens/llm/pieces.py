"""SentencePiece encoding of merge-type vocabularies, and decoding.

A text starts as single characters.  Of the pairs of neighbours that form a
piece, the one of highest score merges first, the leftmost on ties, until no
pair is left.  Words merge side by side, one pair of each at a time; for long
runs of characters an agenda holds the pairs in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landlens.llm.memory import kept_by_worker, release_memory
from landlens.llm.tokens import ID_TYPE, PieceMemory, id_column, parted, text_bounds, vocabulary_path
from landlens.session import ship_package
from landlens.sources.tables import load

#: The sign that stands for a blank inside pieces.
BLANK = "▁"

#: Texts are encoded and checked in runs of about so many characters.
RUN_CHARACTERS = 2_000_000

#: Words of at most so many characters merge side by side, so many words at once.
SHORT, SIDE_BY_SIDE = 24, 10_000

_NO_PAIR = np.iinfo(np.int32).max


def read_model(name: str, folder: str | None = None) -> bytes:
    """A SentencePiece model, read where the job starts and sent to its tasks."""
    with open(vocabulary_path(name, folder), "rb") as file:
        return file.read()


class PieceEncoder:
    """Encodes texts by a merge-type model without text normalisation; ids are little-endian unsigned 32-bit."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        definition = ModelProto.FromString(model)
        kinds, normal = ModelProto.SentencePiece, definition.normalizer_spec
        types = {piece.type for piece in definition.pieces}
        if (
            definition.trainer_spec.model_type != definition.trainer_spec.BPE
            or definition.trainer_spec.treat_whitespace_as_suffix
            or normal.precompiled_charsmap
            or normal.remove_extra_whitespaces
            or not (normal.add_dummy_prefix and normal.escape_whitespaces)
            or types & {kinds.USER_DEFINED, kinds.UNUSED}
        ):
            raise ValueError("only merge-type models that keep texts as they are can be encoded")
        self.library = SentencePieceProcessor(model_proto=model)
        self._ids = {p.piece: i for i, p in enumerate(definition.pieces) if p.type == kinds.NORMAL}
        self._costs = {p.piece: -p.score for p in definition.pieces if p.type == kinds.NORMAL}
        self._unknown = self.library.unk_id()
        self._bytes = (
            [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
            if definition.trainer_spec.byte_fallback
            else None
        )
        # No piece has a blank after another character, or holds a line feed, so none spans such a cut.
        self._whole = any(BLANK in piece.lstrip(BLANK) or "\n" in piece for piece in self._ids)
        self._memory = PieceMemory(self._encode_pieces)

        # Symbols are ids from 1; 0 is none.  A pair of symbols is one number, in ascending order.
        self._symbols = np.zeros(0x110000, np.int64)
        for piece, id_ in self._ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = id_ + 1
        self._size = len(definition.pieces) + 1
        ranks = {cost: rank for rank, cost in enumerate(sorted(set(self._costs.values())))}
        pairs = sorted(
            ((self._ids[piece[:at]] + 1) * self._size + self._ids[piece[at:]] + 1, ranks[self._costs[piece]], id_ + 1)
            for piece, id_ in self._ids.items()
            for at in range(1, len(piece))
            if piece[:at] in self._ids and piece[at:] in self._ids
        )
        self._pairs, self._ranks, self._merged = np.array([*pairs, (1 << 62, 0, 0)], np.int64).T.copy()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; an empty text has none."""
        column = pa.array([BLANK + t.replace(" ", BLANK) if t else "" for t in texts], pa.large_string())
        bounds = text_bounds(column)
        if bounds[0] == bounds[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(column.buffers()[2], np.uint8)[: bounds[-1]]
        starts = np.zeros(len(data) + 1, bool)
        if not self._whole:
            first, second, third = BLANK.encode()
            blank = np.zeros(len(data), bool)
            blank[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            starts[:-1] = blank
            starts[3:-1] &= ~blank[:-3]
            line_ends = np.flatnonzero(data == ord("\n"))
            starts[line_ends] = starts[line_ends + 1] = True
        return self._memory.ids(*parted(column, np.flatnonzero(starts)))

    def _encode_pieces(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        lengths = pc.utf8_length(pieces).to_numpy().astype(np.int64)
        points = np.frombuffer("".join(pieces.to_pylist()).encode("utf-32-le"), "<u4")
        symbols = self._symbols[points]
        ends = np.cumsum(lengths)
        unknown = np.concatenate([[0], np.cumsum(symbols == 0)])
        short = (lengths <= SHORT) & (unknown[ends] == unknown[ends - lengths])
        symbols, few = symbols[np.repeat(short, lengths)], lengths[short]
        at = np.concatenate([[0], np.cumsum(few)])
        parts = [
            id_column(*self._merge_words(symbols[at[i] : at[min(i + SIDE_BY_SIDE, len(few))]], few[i : i + SIDE_BY_SIDE]))
            for i in range(0, len(few), SIDE_BY_SIDE)
        ]
        others = [self._merge(piece) for piece in pieces.filter(pa.array(~short)).to_pylist()]
        parts.append(id_column(np.array([i for ids in others for i in ids], ID_TYPE), np.array([len(ids) for ids in others], np.int64)))
        order = np.argsort(np.concatenate([np.flatnonzero(short), np.flatnonzero(~short)]))
        return pa.concat_arrays(parts).take(pa.array(order))

    def _pair(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys that order pairs of symbols by score and place, and what the pairs merge to."""
        wanted = left * self._size + right
        at = np.searchsorted(self._pairs, wanted)
        return np.where(self._pairs[at] == wanted, self._ranks[at] * (SHORT + 2) + place, _NO_PAIR), self._merged[at]

    def _merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many short words, given their symbols one after the other, and how many each word has."""
        places = np.arange(lengths.max() + 2)
        # A row for each place in a word, between two rows without symbols, and a column for each word.
        rows = np.zeros((len(lengths), len(places)), np.int64)
        rows[(places > 0) & (places <= lengths[:, None])] = symbols
        grid = rows.T.copy()
        after = np.repeat(places[:, None] + 1, len(lengths), axis=1)
        before = after - 2
        keys, merged = np.full(grid.shape, _NO_PAIR, np.int32), np.zeros(grid.shape, np.int32)
        left, word = np.nonzero((grid[:-1] > 0) & (grid[1:] > 0))
        keys[left, word], merged[left, word] = self._pair(grid[left, word], grid[left + 1, word], left)
        while True:
            best = keys.min(axis=0)
            word = np.flatnonzero(best != _NO_PAIR)
            if not len(word):
                break
            left = best[word] % (SHORT + 2)
            right = after[left, word]
            end, start = after[right, word], before[left, word]
            grid[left, word], grid[right, word] = merged[left, word], 0
            keys[right, word] = _NO_PAIR
            after[left, word], before[end, word] = end, left
            keys[left, word], merged[left, word] = self._pair(grid[left, word], grid[end, word], left)
            keys[start, word], merged[start, word] = self._pair(grid[start, word], grid[left, word], start)
        rows = grid.T
        return rows[rows > 0] - 1, (rows > 0).sum(axis=1)

    def _merge(self, text: str) -> list[int]:
        costs = self._costs
        symbols: list[str] = list(text)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        pairs = (text[at : at + 2] for at in range(len(text) - 1))
        agenda = [(costs[pair], at, pair) for at, pair in enumerate(pairs) if pair in costs]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # A pair is out of date once either side has merged with another.
            if right == len(symbols) or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            end = after[left] = after[right]
            if end < len(symbols):
                before[end] = left
                new = pair + symbols[end]
                if new in costs:
                    heappush(agenda, (costs[new], left, new))
            start = before[left]
            if start >= 0:
                new = symbols[start] + pair
                if new in costs:
                    heappush(agenda, (costs[new], start, new))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if (known := self._ids.get(symbol)) is not None:
                ids.append(known)
            elif self._bytes:
                ids += [self._bytes[byte] for byte in symbol.encode()]
            else:
                ids.append(self._unknown)
        return ids


@kept_by_worker
def piece_encoder(model: bytes) -> PieceEncoder:
    """This worker's encoder for a model; later tasks reuse it."""
    release_memory()
    return PieceEncoder(model)


def encode_and_decode(
    documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode whole texts to pieces and decode the ids again.

    Returns one row per row of ``documents``: ``doc_id``, ``token_ids``, ``decoded``
    (the text that the ids stand for) and ``agrees``, whether the sentencepiece
    library gives the same ids.  There are no begin or end ids.

    A null or empty text has no ids and decodes to an empty text.  Repeated rows
    and null ids are encoded like others; an empty table gives no rows; other
    columns are ignored.
    """
    ship_package(documents.sparkSession)
    schema = T.StructType(
        [
            T.StructField("doc_id", documents.schema[id_column].dataType),
            T.StructField("token_ids", T.ArrayType(T.IntegerType())),
            T.StructField("decoded", T.StringType()),
            T.StructField("agrees", T.BooleanType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for some in (part for batch in batches for part in runs(batch)):
            texts = [text or "" for text in some.column(1).to_pylist()]
            ids = [np.frombuffer(x, ID_TYPE) for x in encoder.encode(texts)]
            lists = [x.tolist() for x in ids]
            expected = encoder.library.encode(texts, num_threads=1)
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate(ids).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    some.column(0),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                    pa.array(encoder.library.decode(lists, num_threads=1), pa.string()),
                    pa.array([mine == other for mine, other in zip(lists, expected)]),
                ],
                names=schema.names,
            )

    return documents.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(run, schema)


def runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts, in column 1, have about RUN_CHARACTERS together."""
    lengths = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    nth = np.cumsum(lengths) // RUN_CHARACTERS
    bounds = [0, *(np.flatnonzero(np.diff(nth)) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, stop - start) for start, stop in zip(bounds, bounds[1:]) if stop > start)


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to pieces and decode it; one row a document, with digests of both."""
    found = encode_and_decode(load(spark, tables_dir, "documents"), read_model("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "agrees",
    )
