"""Tests for exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from streamtally.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    lower_ascii,
)
from tests.rows import collect_sorted_rows

ROWS = [*EDGE_CASE_ROWS, (20, "É"), (21, "é"), (22, "one ")]
ROWS += [(doc_id, "Much Copied") for doc_id in range(30, 400)]


def expected_groups() -> dict[str, tuple[int | None, int]]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[lower_ascii(text)].append(doc_id)
    return {
        text: (sort_rows(zip(doc_ids))[-1][0], len(doc_ids))
        for text, doc_ids in ids_by_text.items()
    }


@pytest.mark.parametrize("digest", [sha256, lambda content: F.length(content) % 2])
def test_assigns_duplicate_groups_despite_hash_collisions(spark, digest):
    groups = expected_groups()
    expected = ((doc_id, *groups[lower_ascii(text)]) for doc_id, text in ROWS)
    result_df = find_exact_duplicates(documents(spark, ROWS), digest).drop("digest")
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, row[0] == row[1]) for row in expected
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    rows = collect_sorted_rows(deduplicated_df)
    assert deduplicated_df.columns == docs.columns
    assert all(row[:2] in ROWS and list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    assert sort_rows(
        (lower_ascii(text), doc_id) for doc_id, text, *_ in rows
    ) == sort_rows((text, keep_id) for text, (keep_id, _) in expected_groups().items())


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_result_join_plan_excludes_python_udfs_and_content_column(spark, capsys):
    docs = spark.range(100).selectExpr("id AS doc_id", "CAST(id % 7 AS STRING) AS text")
    find_exact_duplicates(docs).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|content#", plan)
