"""Tests for the corpus pipeline, checking which data each stage removes and preserves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamtally.llm.corpus import DOCUMENTS, LABELS
from streamtally.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    stored_ids,
)
from tests.rows import collect_sorted_rows

CLEAN = [(n, generate_text(n, 80)) for n in range(100, 220)]
# "zorp" is a made-up placeholder for a toxic term.
TOXIC = [
    (n, f"{generate_text(n, n % 70)} zorp {generate_text(-n, 10)} zorp")
    for n in range(300, 340)
]


def write_tables(spark, folder, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(DOCUMENTS.path(folder))
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        LABELS.path(folder)
    )
    return spark.read.parquet(DOCUMENTS.path(folder))


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = generate_text(50, 60)
    overlapping = {
        n: f"{generate_text(n, 70)} {passage} {generate_text(n + 1000, 70)}"
        for n in (20, 21)
    }
    exact_dup = (30, generate_text(100, 80).upper())
    near_dup = (900, generate_text(101, 81))
    passage_only = (22, passage)
    rows = [
        *EDGE_CASE_ROWS,
        *CLEAN,
        *TOXIC,
        exact_dup,
        near_dup,
        passage_only,
        *overlapping.items(),
    ]
    labels = [(n, 0) for n, _ in CLEAN] + [(n, 1) for n, _ in TOXIC]
    docs = write_tables(spark, str(tmp_path), rows, labels)
    dropped_by_stage = {
        "toxicity": TOXIC,
        "exact_dedup": [
            exact_dup,
            (1, None),
            (None, None),
            (4, generate_text(3, 50)),
            (-(2**63), "One"),
        ],
        "near_dedup": [near_dup],
        "substring_dedup": [passage_only, *overlapping.items()],
    }
    added_by_stage = {
        "substring_dedup": [
            (n, t.replace(f"{passage} ", "")) for n, t in overlapping.items()
        ]
    }

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        rows += added_by_stage.get(name, [])
        expected = (
            (n, text, *CONFLICTING_COLUMNS, None if text is None else len(text))
            for n, text in rows
        )
        assert (docs.dtypes, collect_sorted_rows(docs)) == (
            input_dtypes,
            sort_rows(expected),
        ), name
    n_tokens = sum(len(stored_ids(text)) // 4 for _, text in rows)
    assert collect_sorted_rows(
        pack(spark, docs, str(tmp_path)).agg(F.sum("length"))
    ) == [(n_tokens,)]


@pytest.mark.parametrize("rows", [[], [(1, "a text"), (2, "A TEXT")]])
def test_end_to_end_run_returns_packed_pieces(spark, tmp_path, rows):
    write_tables(spark, str(tmp_path), rows, [])
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(pieces_df, "doc_id", "token_ids") == [
        (n, stored_ids(text)) for n, text in rows[1:]
    ]
