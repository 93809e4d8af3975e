"""Tests for corpus queries on the standard tables against equivalent SQL and the tokenizer."""

from __future__ import annotations

import zlib
from itertools import accumulate

import pytest

from streamtally.llm import queries
from tests.ahead import run_ahead
from tests.compare import assert_same_table, connect, query_duckdb
from tests.llm.corpora import stored_ids
from tests.rows import collect_sorted_rows


@pytest.fixture(scope="module")
def corpus_results(request, spark, small_tables):
    with run_ahead(
        request, lambda query: query(spark, small_tables).toArrow()
    ) as results:
        yield results


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.near_copies, queries.repeated_passages]
)
def test_query_matches_equivalent_sql(request, corpus_results, small_tables, query):
    expected = (
        connect(small_tables)
        .sql(queries.equivalent_sql(query.__name__))
        .to_arrow_table()
    )
    assert_same_table(corpus_results[request.node.nodeid].result(), expected)


@pytest.fixture(scope="module")
def token_ids(small_tables) -> dict[int, bytes]:
    rows = query_duckdb(
        small_tables, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    return {doc_id: stored_ids(text) for doc_id, text in rows}


def test_stored_token_ids_match_tokenizer(spark, small_tables, token_ids):
    token_counts = [len(ids) // 4 for ids in token_ids.values()]
    checksums = map(zlib.crc32, token_ids.values())
    expected = zip(
        token_ids, accumulate(token_counts, initial=0), token_counts, checksums
    )
    assert collect_sorted_rows(queries.stored_token_ids(spark, small_tables)) == list(
        expected
    )


def test_packed_pieces_cover_each_token_exactly_once(spark, small_tables, token_ids):
    offsets = dict.fromkeys(token_ids, 0)
    for doc_id, start, length, checksum, *_ in collect_sorted_rows(
        queries.packed_pieces(spark, small_tables)
    ):
        assert start == offsets[doc_id]
        offsets[doc_id] += length
        assert checksum == zlib.crc32(
            token_ids[doc_id][4 * start : 4 * offsets[doc_id]]
        )
    assert offsets == {doc_id: len(ids) // 4 for doc_id, ids in token_ids.items()}
