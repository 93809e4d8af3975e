"""Tests for transducer parity with the SentencePiece library and encode/decode round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from streamtally.llm.encoding import read_tokenizer_file
from streamtally.llm.piece_model import PieceModel
from streamtally.llm.piece_transducer import PieceTransducer
from streamtally.llm.ragged import RaggedArray
from streamtally.llm.sentence_pieces import (
    DEFAULT_PIECE_MODEL,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows
from tests.rows import collect_sorted_rows

# Protobuf fields that override a serialized model's settings when appended to it.
AS_UNIGRAM = b"\x12\x02\x18\x01"
COLLAPSING_SPACES = b"\x1a\x02\x20\x01"
WITHOUT_PREFIX = b"\x1a\x02\x18\x00"
WITHOUT_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"
CASE_FOLDING = SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
VARIANTS = {
    "plain": b"",
    "collapsing": COLLAPSING_SPACES,
    "no prefix": WITHOUT_PREFIX,
    "folding": CASE_FOLDING + COLLAPSING_SPACES,
}

SPACE_MARKER_ID = 28_705
TEXT_FRAGMENTS = [
    "the",
    "in",
    "ation",
    "a",
    "s",
    "e",
    " ",
    "   ",
    "\n",
    "=",
    "-",
    "1",
    "é",
    "漢",
    "𐍈",
    "<s>",
]
TEXT_FRAGMENTS += [
    "A",
    "\u0301",
    "\u0323",
    "ﬁ",
    "ｶ",
    "ﾞ",
    "\u00a0",
    "\x01",
    "\x00",
    "▁",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)


def build_tokenizer_pair(
    override: bytes,
) -> tuple[PieceTransducer, SentencePieceProcessor]:
    model_proto = read_tokenizer_file(None, DEFAULT_PIECE_MODEL) + override
    return PieceTransducer(PieceModel.parse(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.fixture(scope="module")
def plain():
    return build_tokenizer_pair(b"")


@pytest.fixture(scope="module", params=VARIANTS.values(), ids=list(VARIANTS))
def variant(request, plain):
    return build_tokenizer_pair(request.param) if request.param else plain


def encode_texts(transducer: PieceTransducer, texts: list[str]) -> list[list[int]]:
    return transducer.encode(pa.array(texts)).to_lists().to_pylist()


@given(texts=TEXTS)
@settings(deadline=None, derandomize=True)
def test_shortest_path_encoding_matches_reference_bpe(variant, texts):
    transducer, reference = variant
    ids = encode_texts(transducer, texts)
    assert ids == reference.encode(texts)
    decoded = transducer.decode(RaggedArray.from_lists(ids, np.int32)).to_pylist()
    assert decoded == [reference.decode(row) for row in ids]


def test_encoding_concatenated_vocab_pieces_matches_reference(plain):
    transducer, reference = plain
    sampled_ids = np.random.default_rng(0).integers(
        259, reference.vocab_size(), size=(20_000, 3)
    )
    texts = ["".join(reference.id_to_piece(ids)) for ids in sampled_ids.tolist()]
    assert encode_texts(transducer, texts) == reference.encode(texts)


@given(
    st.lists(
        st.integers(0, 400) | st.integers(0, 31_999) | st.just(SPACE_MARKER_ID),
        max_size=12,
    )
)
@settings(deadline=None, derandomize=True, max_examples=300)
def test_decoding_arbitrary_ids_matches_reference(variant, ids):
    transducer, reference = variant
    assert transducer.decode(RaggedArray.from_lists([ids], np.int32))[
        0
    ].as_py() == reference.decode(ids)


def test_unigram_encoding_maximizes_score():
    transducer, reference = build_tokenizer_pair(AS_UNIGRAM)
    texts = ["the international nation", "unbelievable 𐍈 déjà vu", "aaaaaaa == 12"]
    for actual, expected in zip(
        encode_texts(transducer, texts), reference.encode(texts)
    ):
        assert reference.decode(actual) == reference.decode(expected)
        assert sum(map(reference.get_score, actual)) >= sum(
            map(reference.get_score, expected)
        )


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.parse(
            read_tokenizer_file(None, DEFAULT_PIECE_MODEL) + WITHOUT_BYTE_FALLBACK
        )


def test_dataframe_encode_decode_round_trip(spark, plain):
    encoded_df = encode_pieces(documents(spark, EDGE_CASE_ROWS), verify=True)
    expected_texts = sort_rows((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    expected_ids = ((doc_id, plain[1].encode(text)) for doc_id, text in expected_texts)
    assert collect_sorted_rows(encoded_df) == sort_rows(
        (doc_id, len(ids), ids, True) for doc_id, ids in expected_ids
    )
    assert collect_sorted_rows(decode_pieces(encoded_df)) == expected_texts
    assert decode_pieces(encode_pieces(documents(spark, []))).isEmpty()


def test_decodes_null_and_out_of_range_ids(spark):
    rows = [(1, None), (2, [None, -1, 99_999])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    assert collect_sorted_rows(decode_pieces(encoded_df)) == [(1, ""), (2, " ⁇ " * 3)]
