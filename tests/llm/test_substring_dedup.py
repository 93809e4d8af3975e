"""Tests for substring deduplication against a brute-force count of all sliding windows."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from streamtally.llm.substring_dedup import Seeding, remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Rows,
    documents,
    sort_rows,
    generate_text,
    split_words,
)
from tests.rows import collect_sorted_rows


def brute_force(rows: Rows, window_size: int) -> list[tuple]:
    doc_words = [tuple(split_words(text)) for _, text in rows]
    doc_windows = [
        [words[i : i + window_size] for i in range(len(words) - window_size + 1)]
        for words in doc_words
    ]
    counts = Counter(window for windows in doc_windows for window in windows)
    results = []
    for (doc_id, _), words, windows in zip(rows, doc_words, doc_windows):
        starts = [i for i, window in enumerate(windows) if counts[window] > 1]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), remaining_text))
    return sort_rows(results)


def overlapping_passages() -> Rows:
    """Build excerpts of one passage near the length threshold, plus texts with internal repeats."""
    rng = Random(0)
    passage = generate_text(10, 400).split()
    texts = []
    for seed in range(40):
        start, length = rng.randrange(350), rng.randrange(30, 48)
        parts = (
            generate_text(100 + seed, seed % 9),
            *passage[start : start + length],
            generate_text(seed + 200, 9),
        )
        texts.append(" ".join(parts))
    for length in (34, 35):
        texts += [
            f"{marker} {generate_text(length, length)} {marker}" for marker in "AB"
        ]
    texts += [
        f"{generate_text(11, 36)} between {generate_text(11, 36)}",
        "la " * 35,
        "na " * 36,
        "to be " * 90,
    ]
    texts += [generate_text(12, 50), generate_text(12, 50).upper()]
    texts += [" ".join(rng.choices("abc", k=60)) for _ in range(30)]
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("seeding", [Seeding(), Seeding(8, 3, stretches_per_task=4)])
def test_removed_words_match_brute_force(spark, seeding):
    rows = [*EDGE_CASE_ROWS, *overlapping_passages()]
    result_df = remove_duplicate_substrings(documents(spark, rows), seeding)
    actual = collect_sorted_rows(result_df, "doc_id", "n_words", "n_removed", "text")
    expected = brute_force(rows, seeding.min_words)
    assert (
        sort_rows((*row[:3], " ".join(split_words(row[3]))) for row in actual)
        == expected
    )
    assert all(
        (doc_id, text) in rows for doc_id, _, n_removed, text in actual if not n_removed
    )
    assert set(collect_sorted_rows(result_df, "row", "start", "anchor")) == {
        ("row", "start", "anchor")
    }


def test_removes_shared_passage_as_single_span_and_preserves_whitespace(spark):
    passage = generate_text(1, 70)
    rows = [(n, f"Title{n}\n\nfirst{n}  {passage}\nlast{n}\tword") for n in range(600)]
    actual = (
        remove_duplicate_substrings(documents(spark, rows))
        .select("doc_id", "text", "repeats")
        .collect()
    )
    assert len(actual) == len(rows)
    for n, text, repeats in actual:
        assert (text, repeats) == (f"Title{n}\n\nfirst{n}  last{n}\tword", [(2, 72)])


def test_rejects_invalid_seed_config():
    with pytest.raises(ValueError):
        Seeding(min_words=5)
