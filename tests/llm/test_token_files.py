"""Tests for token files: binary block layout and lossless round trips."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.llm.block_codec import decode_blocks, encode_blocks
from streamtally.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    stored_ids,
)
from tests.rows import collect_sorted_rows


@given(st.integers(0, 700), st.integers(0, 32), st.integers(0, 32), st.floats(0, 100))
@settings(deadline=None, derandomize=True, max_examples=300)
def test_blocks_round_trip_at_any_bit_width(count, bits, outlier_bits, percentile):
    rng = np.random.default_rng(count)
    bit_widths = np.where(rng.random(count) < 0.05, outlier_bits, bits)
    values = rng.integers(1 << bit_widths).astype(np.uint32)
    assert np.array_equal(
        decode_blocks(encode_blocks(values, percentile))[:count], values
    )


def test_block_stores_minimum_bit_packed_offsets_and_exceptions():
    values = np.tile([1000, 1001, 1002, 1003], 32)
    values[5] += 0x0102 << 2
    header = b"\xe8\x03\0\0\x02\x01\x02"
    low_bits = b"\xe4" * 32
    exception = b"\x05\x02\x01"
    assert encode_blocks(values).values.tobytes() == header + low_bits + exception


def test_token_files_preserve_document_order_and_support_random_access(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, n)) for n in range(300, 10, -1))]
    rows += [(9, generate_text(9, 3000))] * 12
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, rows), str(output_dir), shard_tokens=5000, range_bytes=30_000
    )
    result_df = read_token_files(spark, str(output_dir))
    starts, token_counts, doc_ids, ids = zip(
        *collect_sorted_rows(result_df, "start", "n_tokens", "doc_id", "token_ids")
    )
    expected = sort_rows((doc_id, stored_ids(text)) for doc_id, text in rows)
    assert sort_rows(zip(doc_ids, ids)) == expected
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]
    assert list(starts) == list(accumulate(token_counts[:-1], initial=0))

    files = sorted(output_dir.glob("*.pfor"))
    assert any(file.stem.endswith("-00001") for file in files)
    shards = [ShardReader(pa.BufferReader(file.read_bytes())) for file in files]
    assert b"".join(
        shard.tokens(0, shard.n_tokens).tobytes() for shard in shards
    ) == b"".join(ids)
    largest_shard = max(shards, key=lambda shard: shard.n_tokens)
    for start, stop in ((0, 0), (127, 129), (128, 256), (1000, 1001)):
        assert np.array_equal(
            largest_shard.tokens(start, stop), largest_shard.tokens(0, 2000)[start:stop]
        )
    with pytest.raises(ValueError, match="whole shard"):
        ShardReader(pa.BufferReader(files[0].read_bytes()[:-1]))


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path))


def test_failed_write_cleans_up_staging_files_and_allows_retry(spark, tmp_path):
    docs = documents(spark, [(1, generate_text(1, 300))])
    with pytest.raises(Exception, match="TypeError"):
        write_token_files(docs, str(tmp_path), percentile=None)
    assert not list(tmp_path.iterdir())
    write_token_files(docs, str(tmp_path))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path)), "doc_id") == [
        (1,)
    ]
