"""Token ids of whole texts, by a vocabulary file of the tokenizers library.

Texts are cut where white space follows a word, and between plain letters and
the punctuation that ends clauses.  The byte-pair vocabularies in use never merge
across such a cut, so the ids of the pieces, joined, are the ids of the text.
The cuts are found on the bytes of a whole Arrow column, which also numbers the
distinct pieces; only those are looked up, and each worker remembers the ids of
pieces it has met.  Texts with other white space, or with the string of a special
token, are encoded in one go, as the cuts are not proven safe there.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landlens.llm.memory import kept_by_worker, release_memory

#: Pieces remembered per worker, about 20 MB.
MAX_PIECES = 500_000

#: Pieces of more bytes are rare and large; they are encoded each time.
LONGEST_REMEMBERED = 60

ID_TYPE = np.dtype("<u4")

#: Texts of about so many bytes are cut at once.
RUN_BYTES = 4 << 20

#: Pieces that the tokenizer encodes at once: until their ids are read, it holds about a kilobyte for each.
PIECES_AT_ONCE = 10_000

# What a byte of UTF-8 is to the cuts.
_OTHER, _BLANK, _LETTER, _MARK = range(4)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[list(b" \n")] = _BLANK
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER
_KINDS[list(b".,;:!?")] = _MARK

#: Unicode white space but for blanks and line feeds.
_OTHER_SPACE = "[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The definition of a vocabulary, read where the job starts and sent to its tasks."""
    with open(vocabulary_path(name, folder), encoding="utf-8") as file:
        return file.read()


def id_column(ids: np.ndarray, counts: np.ndarray) -> pa.LargeBinaryArray:
    """The ids of several pieces, given one after the other, as a column with one value a piece."""
    ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]) * ID_TYPE.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(ID_TYPE))])


def text_bounds(texts: pa.LargeStringArray) -> np.ndarray:
    """Where each text starts in the bytes of its column, and where the last one ends."""
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def parted(texts: pa.LargeStringArray, cuts: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The pieces of all texts between cuts, and the number of the first piece of each text (and of the end)."""
    bounds = text_bounds(texts)
    starts = np.zeros(bounds[-1] - bounds[0] + 1, bool)
    starts[cuts - bounds[0]] = starts[bounds - bounds[0]] = True
    starts = np.flatnonzero(starts) + bounds[0]
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), texts.buffers()[2])
    return pieces, np.searchsorted(starts, bounds)


class PieceMemory:
    """The ids of pieces met before, those met last first; pieces not met for long leave when it is full.

    Both are Arrow columns, which take a fraction of the memory of Python texts.
    """

    def __init__(self, encode: Callable[[pa.LargeStringArray], pa.LargeBinaryArray], max_pieces: int = MAX_PIECES):
        self._encode, self._max_pieces = encode, max_pieces
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def ids(self, pieces: pa.LargeStringArray, first: np.ndarray) -> list[bytes]:
        """The joined ids of each text, given all pieces and the number of each text's first one (and of the end)."""
        numbered = pieces.dictionary_encode()
        placed = self.known(numbered.dictionary).take(numbered.indices)
        ends = np.frombuffer(placed.buffers()[1], np.int64)[first].tolist()
        joined = memoryview(placed.buffers()[2] or b"")
        return [joined[start:stop].tobytes() for start, stop in zip(ends, ends[1:])]

    def known(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of distinct pieces, in their order."""
        places = pc.fill_null(pc.index_in(pieces, value_set=self._pieces), -1).to_numpy().astype(np.int64)
        new = places < 0
        others = np.ones(len(self._pieces), bool)
        others[places[~new]] = False
        places[new] = len(self._pieces) + np.arange(new.sum())
        ids = pa.concat_arrays([self._ids, self._encode(pieces.filter(pa.array(new)))]).take(pa.array(places))

        short = pc.less_equal(pc.binary_length(pieces), LONGEST_REMEMBERED)
        others = pa.array(np.flatnonzero(others)[: max(0, self._max_pieces - len(pieces))])
        self._pieces = pa.concat_arrays([pieces.filter(short)[: self._max_pieces], self._pieces.take(others)])
        self._ids = pa.concat_arrays([ids.filter(short)[: self._max_pieces], self._ids.take(others)])
        return ids


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._memory = PieceMemory(self._encode_pieces)

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of an Arrow column; a null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        nth = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // RUN_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(nth)) + 1).tolist(), len(texts)]
        return [ids for start, stop in zip(bounds, bounds[1:]) for ids in self._encode_run(texts.slice(start, stop - start))]

    def _encode_run(self, texts: pa.LargeStringArray) -> list[bytes]:
        bounds = text_bounds(texts)
        if bounds[0] == bounds[-1]:
            return [b""] * len(texts)
        return self._memory.ids(*parted(texts, self._cuts(texts, bounds)))

    def _cuts(self, texts: pa.LargeStringArray, bounds: np.ndarray) -> np.ndarray:
        """Where the texts may be cut, in the bytes of their column."""
        kinds = _KINDS[np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]]
        here, before = kinds[1:], kinds[:-1]
        cuts = (here == _BLANK) & (before != _BLANK) | (here == _MARK) & (before == _LETTER)
        cuts = np.flatnonzero(cuts) + 1 + bounds[0]
        whole = pc.match_substring_regex(texts, _OTHER_SPACE)
        for token in self._special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        if pc.any(whole).as_py():
            whole = whole.to_numpy(zero_copy_only=False)
            cuts = cuts[~whole[np.searchsorted(bounds, cuts, "right") - 1]]
        return cuts

    def _encode_pieces(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        ids, counts = [np.zeros(0, ID_TYPE)], [np.zeros(0, np.int64)]
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces.slice(at, PIECES_AT_ONCE).to_pylist()
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            counts.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE, counts[-1].sum()))
        return id_column(np.concatenate(ids), np.concatenate(counts))


@kept_by_worker
def encoder(vocabulary: str) -> Encoder:
    """This worker's encoder for a vocabulary; later tasks reuse it."""
    release_memory()
    return Encoder(vocabulary)
