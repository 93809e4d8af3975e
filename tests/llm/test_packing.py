"""Tests for sequence packing: optimal cuts and in-order reconstruction of documents."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate, compress, pairwise, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.llm.encoding import EOS_TOKEN_ID
from streamtally.llm.packing import (
    Packing,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_token_ids,
    sort_rows,
    generate_text,
    stored_ids,
)
from tests.rows import collect_sorted_rows

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "token_ids",
)


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=8)
)
@settings(deadline=None, derandomize=True)
def test_optimal_cuts_minimize_cost(candidates):
    positions = list(accumulate((gap for gap, _ in candidates), initial=0))
    penalties = [0, *(penalty for _, penalty in candidates)]

    def compute_cost(cuts: list[int]) -> float:
        paddings = [10 - (end - start) for start, end in pairwise(cuts)]
        total = sum(paddings) + sum(penalties[positions.index(cut)] for cut in cuts)
        return total if min(paddings) >= 0 else float("inf")

    cut_masks = product([False, True], repeat=len(positions) - 2)
    min_cost = min(
        compute_cost(list(compress(positions, [True, *mask, True])))
        for mask in cut_masks
    )
    assert compute_cost(find_optimal_cuts(positions, penalties, 10)) == min_cost


def test_pieces_fill_sequences_and_reconstruct_documents_in_order(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n * 7 % 900)) for n in range(400, 10, -1)),
    ]
    pieces = collect_sorted_rows(
        pack_documents(documents(spark, rows), range_bytes=200_000), *PLACEMENT_COLUMNS
    )
    seq_lengths, reconstructed = defaultdict(int), []
    for sequence_id, offset, doc_id, start, length, doc_tokens, ids in pieces:
        assert offset == seq_lengths[sequence_id] and len(ids) == 4 * length > 0
        seq_lengths[sequence_id] += length
        if not start:
            reconstructed.append([doc_id, b"", doc_tokens])
        assert (
            reconstructed[-1][::2] == [doc_id, doc_tokens]
            and len(reconstructed[-1][1]) == 4 * start
        )
        reconstructed[-1][1] += ids
    expected = sort_rows(
        (doc_id, ids := stored_ids(text), len(ids) // 4) for doc_id, text in rows
    )
    assert sort_rows(map(tuple, reconstructed)) == expected
    assert [row[0] for row in reconstructed] == [row[0] for row in expected]
    assert max(seq_lengths.values()) <= 2048 and sum(
        seq_lengths.values()
    ) > 0.97 * 2048 * len(seq_lengths)


def test_cuts_align_with_document_and_sentence_boundaries(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 300)) for doc_id in range(30)]
    )
    pieces = collect_sorted_rows(pack_documents(docs, Packing(length=512)), "token_ids")
    assert {np.frombuffer(ids, "<u4")[-1] for (ids,) in pieces} == {
        EOS_TOKEN_ID,
        *get_token_ids("."),
    }


def test_pads_sequences_unless_length_is_power_of_two(spark):
    texts = ["a " * 5, "a " * 6, "a " * 7]
    pieces_df = pack_documents(documents(spark, enumerate(texts)), Packing(length=14))
    first, second, third = map(stored_ids, texts)
    assert collect_sorted_rows(build_padded_sequences(pieces_df, 14, pad_id=9)) == [
        (0, [0, 1], 13, first + second + b"\x09\0\0\0"),
        (1, [2], 8, third),
    ]


def test_empty_input_returns_no_rows_and_empty_texts_return_eos(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    pieces_df = pack_documents(documents(spark, [(1, None), (2, "")]))
    assert collect_sorted_rows(pieces_df, "offset", "token_ids") == [
        (0, stored_ids("")),
        (1, stored_ids("")),
    ]
