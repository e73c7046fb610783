"""SentencePiece encoding against the sentencepiece library, on texts made up here."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landlens.llm.pieces import PieceEncoder, encode_and_decode, read_model
from landlens.llm.tokens import ID_TYPE, PieceMemory

TEXTS = [None, "", " ", "\n", "  two  blanks  ", "tab\tend", "a▁b", "\x00", "đất 日本語 🙂", "<s> </s> <0x41>", "=" * 99, "same", "same", "ab " * 20_000, "x" * 30_000]


@pytest.fixture(scope="module")
def model():
    return read_model("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@settings(max_examples=500, deadline=None)
@given(text=st.one_of(st.text(), st.text("aeinrst  \n.,-=12▁é")))
def test_ids_equal_the_library(encoder, text):
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, ID_TYPE).tolist() == encoder.library.encode(text)


def test_words_of_any_length_merge_like_the_library(encoder):
    # Made-up words: on both sides of the length up to which words merge side by side, and with unknown characters.
    texts = [("thening" * 9)[:length] + end for length in range(1, 40) for end in ("", "日", " the")]
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoder.encode(texts)] == encoder.library.encode(texts)


def test_remembered_pieces_are_bounded():
    met = []

    def encode(pieces):
        met.extend(pieces.to_pylist())
        return pa.array([piece.encode() for piece in pieces.to_pylist()], pa.large_binary())

    memory = PieceMemory(encode, max_pieces=3)
    for pieces in (["a", "b"], ["c", "a"], ["d", "a"], ["a", "b"], ["v", "w", "x", "y", "z"], ["x", "y"]):
        assert memory.known(pa.array(pieces, pa.large_string())).to_pylist() == [piece.encode() for piece in pieces]
    assert met == ["a", "b", "c", "d", "b", "v", "w", "x", "y", "z", "y"]


def test_texts_of_a_table(spark, model, encoder):
    rows = [(i if i else None, text, "extra", 1) for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, agrees int")
    found = {r.doc_id: r for r in encode_and_decode(documents, model).collect()}
    assert len(found) == len(TEXTS)
    for id_, text, *_ in rows:
        ids = encoder.library.encode(text or "")
        assert (found[id_].token_ids, found[id_].decoded, found[id_].agrees) == (ids, encoder.library.decode(ids), True)
    assert encode_and_decode(documents.limit(0), model).count() == 0
