"""Tests for batching, word splitting, cached encoding, range partitioning and skewed joins."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.llm.encoding import (
    WORD_TOKENIZER,
    BatchEncoder,
    WordCache,
    read_tokenizer_file,
)
from streamtally.llm.ragged import RaggedArray
from streamtally.llm.ranges import range_partition_by_id
from streamtally.llm.shuffles import salted_join
from streamtally.llm.tasks import rebatch_by_size, rebatch_by_key
from streamtally.llm.words import WordBatch
from tests.llm.corpora import (
    BYTE_TOKENIZER,
    documents,
    get_token_ids,
    lower_ascii,
    generate_text,
    get_shingles,
    split_words,
)
from tests.rows import settings

TEXT_FRAGMENTS = [
    *"aBÉßİΣ.,!'s1 \t\n\x0b\x1c\x85 ́漢😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@given(TEXTS, st.integers(1, 3))
@examples(deadline=None, derandomize=True)
def test_words_and_shingles_match_whitespace_split(texts, shingle_size):
    texts = list(map(lower_ascii, texts))
    words = WordBatch.of(pa.array(["sliced off", *texts])[1:])
    assert words.joined(words.codes).to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]
    expected = [get_shingles(text, shingle_size) for text in texts]
    for actual in (
        words.shingle_hashes(shingle_size),
        words.shingle_codes(shingle_size),
    ):
        assert actual.as_sets().lengths.tolist() == list(map(len, expected))
        assert len(set(actual.values)) == len(set().union(*expected))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def named_encoder(request) -> tuple[str, BatchEncoder]:
    return request.param, BatchEncoder(read_tokenizer_file(None, request.param))


@given(texts=TEXTS)
@examples(deadline=None, derandomize=True, max_examples=200)
def test_encoder_matches_reference_tokenizer(named_encoder, texts):
    name, encoder = named_encoder
    actual = encoder.encode(pa.array(texts)).to_lists().to_pylist()
    assert actual == [get_token_ids(text, name) for text in texts]


def test_word_cache_encodes_only_misses_and_handles_overflow():
    cache_misses = []

    def encode(words: pa.Array) -> RaggedArray:
        cache_misses.extend(words.to_pylist())
        return RaggedArray.from_lists(
            [word.encode() for word in words.to_pylist()], np.int32
        )

    cache = WordCache(encode, capacity=4)
    for words in (["a", "bb"], ["bb", "", "a"], ["c", "d", "a"], ["d", "bb"]):
        assert cache(pa.array(words)).to_lists().to_pylist() == [
            list(w.encode()) for w in words
        ]
    assert cache_misses == ["a", "bb", "", "c", "d", "d"]


@given(st.lists(st.integers(0, 300), min_size=1), st.integers(1, 5))
@examples(deadline=None, derandomize=True)
def test_rebatching_ignores_input_boundaries_and_preserves_key_groups(
    sizes, batch_size
):
    rows = pa.record_batch(
        {"text": ["x" * size for size in sizes], "key": sorted(sizes)}
    )
    input_batches = [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]
    assert list(rebatch_by_size(input_batches, 400)) == list(
        rebatch_by_size([rows], 400)
    )
    grouped_batches = list(rebatch_by_key(rebatch_by_size(input_batches, 400), "key"))
    assert pa.concat_batches(grouped_batches) == rows
    assert sum(len(set(batch["key"].to_pylist())) for batch in grouped_batches) == len(
        set(sizes)
    )


def test_ranges_are_contiguous_balanced_and_independent_of_input_partitioning(spark):
    rows = [(i**3, generate_text(i, 400 if i < 100 else 20)) for i in range(1000)]
    forward_result, reverse_result = (
        range_partition_by_id(documents(spark, rows[::step], num_partitions), 40_000)
        .toArrow()
        .to_pylist()
        for step, num_partitions in ((1, 1), (-1, 5))
    )
    assert (
        forward_result == reverse_result
        and [(row["doc_id"], row["text"]) for row in forward_result] == rows
    )
    partition_sizes = Counter()
    for row in forward_result:
        partition_sizes[row["part"]] += len(row["text"])
    assert len(partition_sizes) > 6 and max(partition_sizes.values()) < 80_000


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup_df = spark.range(-1, 15_000).selectExpr("id AS key", "2 * id AS twice")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how="left")
        actual = (
            joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pylist()
        )
    assert sorted(row["id"] for row in actual) == list(range(30_000))
    assert all(
        row["twice"] == (2 * row["key"] if row["key"] < 15_000 else None)
        for row in actual
    )
    assert max(Counter(row["task"] for row in actual).values()) < 4500
