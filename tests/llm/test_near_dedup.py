"""Tests for near-duplicate connected components against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from streamtally.llm import near_dedup
from streamtally.llm.near_dedup import find_near_duplicates
from streamtally.llm.similarity import Similarity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Rows,
    documents,
    sort_rows,
    generate_text,
    get_shingles,
)
from tests.rows import collect_sorted_rows


def brute_force(rows: Rows, similarity: Similarity) -> list[tuple]:
    shingle_sets = [get_shingles(text, similarity.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    return sort_rows(
        (row[0], len(s), min_ids.get(label))
        for row, s, label in zip(rows, shingle_sets, labels)
    )


def mutate_text(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_rows() -> Rows:
    """Build copies above and below the threshold, a transitive chain, and texts sharing only a footer."""
    rng, texts = Random(0), []
    for seed, length in enumerate([12, 40, 110, 150, 900], 10):
        original = generate_text(seed, length)
        texts += [
            mutate_text(original, rng.randrange(length // 14 + 2), rng)
            for _ in range(14)
        ]
    chain_words = generate_text(20, 400).split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 20)]
    texts += [
        f"{generate_text(seed, 8)} {generate_text(21, 40)}" for seed in range(30, 45)
    ]
    unique_words = [f"w{i}" for i in range(1001)]
    texts += [" ".join(unique_words[:length]) for length in (1001, 801, 640, 11, 9, 7)]
    rng.shuffle(texts)
    return list(enumerate([*texts, texts[0].upper().replace(" ", "\n")], 100))


@pytest.mark.parametrize(
    ("similarity", "block"),
    [(Similarity(shingle_words=2), 3), (Similarity(5, 60, 32), 128)],
)
def test_components_match_brute_force(spark, monkeypatch, similarity, block):
    monkeypatch.setattr(near_dedup, "_SMALL_BLOCK", block)
    monkeypatch.setattr(near_dedup, "_COMMON_MEMBERS", 1)
    rows = [*EDGE_CASE_ROWS, *make_near_duplicate_rows(), (50, generate_text(1, 61))]
    result_df = find_near_duplicates(documents(spark, rows), similarity)
    assert collect_sorted_rows(result_df.drop("kept")) == brute_force(rows, similarity)
    assert result_df.where("kept != (doc_id <=> component_id)").isEmpty()


def test_large_duplicate_cluster_has_bounded_shuffle_volume(spark, monkeypatch):
    row_counts = []
    original_compare = near_dedup._compare

    def compare_spy(members, *args):
        row_counts.append(members.count())
        return original_compare(members, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    rng, original = Random(1), generate_text(7, 300)
    rows = [(doc_id, mutate_text(original, 1, rng)) for doc_id in range(1500)]
    assert set(
        collect_sorted_rows(
            find_near_duplicates(documents(spark, rows)), "component_id"
        )
    ) == {(0,)}
    assert sum(row_counts) < 4 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        Similarity(percent=0)
