"""Tests for scaled sketches against the exact overlap of shingle sets."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamtally.llm.fingerprints import (
    ScaledSketch,
    format_sketch,
    containment,
    fingerprint_documents,
    resemblance,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.rows import collect_sorted_rows

SKETCH = ScaledSketch()


def compare_pairs(spark, pairs, *metrics, sketch=SKETCH) -> list[tuple]:
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(indexed_pairs, "n int, x string, y string")
    sketches_df = fingerprint_documents(
        pairs_df, sketch, {"a": "x", "b": "y"}, keep=["n"]
    )
    metric_columns = (metric(F.col("a"), F.col("b")) for metric in metrics)
    return [
        row[1:] for row in collect_sorted_rows(sketches_df.select("n", *metric_columns))
    ]


def test_sketch_keeps_hashes_within_threshold_or_falls_back_to_minimum():
    texts = pa.array(
        [generate_text(seed, length) for seed in range(20) for length in (1, 7, 2000)]
    )
    all_hashes = ScaledSketch(scale=1).of(texts).to_pylist()
    expected = [
        [h for h in hashes if h <= SKETCH.threshold] or hashes[:1]
        for hashes in all_hashes
    ]
    assert SKETCH.of(texts).to_pylist() == expected
    assert 200 < len(expected[2]) < 300


def test_containment_detects_excerpt_in_long_document(spark):
    words = generate_text(1, 50_000).split()
    book = " ".join(words)
    excerpt = " ".join(words[700:900])
    half_copied = f"{' '.join(words[:1500])} {generate_text(2, 1500)}"
    pairs = [
        (excerpt.upper(), book),
        (half_copied, book),
        (generate_text(3, 200), book),
        ("", None),
        ("a", ""),
    ]
    contained, partial, disjoint, both_empty, one_empty = compare_pairs(
        spark, pairs, containment, resemblance
    )
    assert contained == (1.0, pytest.approx(0.004, abs=0.003))
    assert partial == (pytest.approx(0.5, abs=0.1), pytest.approx(0.029, abs=0.01))
    assert (disjoint, both_empty, one_empty) == ((0.0, 0.0), (1.0, 1.0), (0.0, 0.0))


def test_merged_sketches_match_sketch_of_concatenated_texts(spark):
    unigram_sketch = ScaledSketch(shingle_words=1)
    pairs = [
        (generate_text(a, a), generate_text(b + 1000, b))
        for a in (0, 1, 2, 500)
        for b in (0, 3, 90)
    ]
    merged = compare_pairs(spark, pairs, unigram_sketch.merged, sketch=unigram_sketch)
    expected = unigram_sketch.of(pa.array(map(" ".join, pairs))).to_pylist()
    assert [sketch for (sketch,) in merged] == expected


def test_fingerprints_every_row_by_normalized_words_only(spark):
    sketches_df = fingerprint_documents(
        documents(spark, EDGE_CASE_ROWS), keep=["doc_id", "text", "sketch"]
    )
    actual = collect_sorted_rows(
        sketches_df.select("text", format_sketch(F.col("sketch")))
    )
    fingerprints = {
        (" ".join(split_words(text)).lower(), fingerprint)
        for text, fingerprint in actual
    }
    assert len(actual) == len(EDGE_CASE_ROWS) and ("", "") in fingerprints
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len({fingerprint for _, fingerprint in fingerprints})
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()
