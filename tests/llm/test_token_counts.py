"""Tests for incremental token counts against a full re-encoding of the edited text."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.llm.encoding import WORD_TOKENIZER, encoder_for, read_tokenizer_file
from streamtally.llm.token_counts import (
    CountedText,
    apply_edits,
    count_tokens,
    recount_stale_leaves,
)
from tests.llm.corpora import (
    BYTE_TOKENIZER,
    EDGE_CASE_ROWS,
    documents,
    get_token_ids,
    sort_rows,
)
from tests.rows import collect_sorted_rows

EDIT_SCHEMA = (
    "doc_id bigint, edit_no int, position bigint, deleted bigint, inserted string"
)
TEXT_FRAGMENTS = [
    "the",
    "ing",
    "'s",
    "'",
    "l",
    "12",
    ".",
    " ",
    " ",
    "\n",
    " ",
    "́",
    "😀",
    "<|",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "endoftext|>"]), max_size=40
).map("".join)
EDITS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 90), st.integers(0, 40), TEXT_STRATEGY), max_size=3
)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@given(
    text=TEXT_STRATEGY,
    revisions=st.lists(EDITS_STRATEGY, min_size=1, max_size=3),
    leaf_chars=st.integers(1, 12),
)
@settings(deadline=None, derandomize=True, max_examples=150)
def test_incremental_counts_match_full_recount(name, text, revisions, leaf_chars):
    encoder = encoder_for(read_tokenizer_file(None, name))
    document = CountedText.of(1, text, leaf_chars)
    for edits in revisions:
        for position, deleted, inserted in edits:
            document.edit(position, deleted, inserted)
            text = text[:position] + inserted + text[position + deleted :]
        (row,) = recount_stale_leaves([document], encoder).to_pylist()
        assert (row["text"], row["n_tokens"]) == (text, len(get_token_ids(text, name)))


def test_applies_edits_to_stored_table_incrementally(spark, tmp_path):
    count_tokens(documents(spark, EDGE_CASE_ROWS)).write.parquet(f"{tmp_path}/counted")
    edits = [
        (1, 1, 5, 5, "into nothing"),
        (4, 2, 0, 1, None),
        (4, None, -3, 3, "ab "),
        (6, 1, None, None, "!"),
        (6, 1, None, None, "!"),
        (7, 1, 90_000, 3, "a change"),
        (8, 1, 10, 10**12, ""),
        (None, 1, 0, 9, "no id"),
        (99, 1, 0, 9, "no document"),
    ]
    transforms = {
        1: lambda text: "into nothing",
        4: lambda text: f"b {text}",
        6: lambda text: f"{text}!!",
        7: lambda text: f"{text[:90_000]}a change{text[90_003:]}",
        8: lambda text: text[:10],
    }
    counts_df = spark.read.parquet(f"{tmp_path}/counted")
    edited_df = apply_edits(counts_df, spark.createDataFrame(edits, EDIT_SCHEMA))
    expected_texts = [
        (doc_id, transforms.get(doc_id, str)(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual = collect_sorted_rows(
        edited_df, "doc_id", "text", "n_tokens", "encoded_chars"
    )
    assert [row[:3] for row in actual] == sort_rows(
        (*row, len(get_token_ids(row[1]))) for row in expected_texts
    )
    encoded_chars = {row[0]: row[3] for row in actual}
    assert encoded_chars[5] == 0 < encoded_chars[7] < 400


def test_empty_input_returns_no_rows(spark):
    edits_df = spark.createDataFrame([(1, 1, 0, 0, "x")], EDIT_SCHEMA)
    assert apply_edits(count_tokens(documents(spark, [])), edits_df).isEmpty()
