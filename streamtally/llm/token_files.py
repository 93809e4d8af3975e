"""Block-compressed binary files of token ids that support random access.

A dataset is a folder of shards, whose names sort in document order, and a Parquet ``manifest``
table that lists them. The dataset is complete once the manifest is committed. Shard layout:

    blocks      see ``block_codec``
    index       8 bytes per entry: each block's start offset, then the last block's end offset
    documents   17 bytes each: doc_id, token count, and a null flag for the id
    footer      24 bytes: token count, document count, and ``MAGIC``

Executors access the folder through ``pyarrow.fs``, so it must be on a file system that both Spark
and Arrow support.
"""

from __future__ import annotations

import itertools
import math
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.block_codec import (
    BLOCK_SIZE,
    BIT_WIDTH_PERCENTILE,
    decode_blocks,
    encode_blocks,
)
from streamtally.llm.encoding import (
    EOS_TOKEN_ID,
    encoder_for,
    read_tokenizer_file,
    append_eos_token,
)
from streamtally.llm.ragged import RaggedArray, lengths_to_offsets
from streamtally.llm.ranges import RANGE_BYTES, range_partition_by_id
from streamtally.llm.shuffles import materialize_and_clean_shuffles
from streamtally.llm.tasks import Batches, map_batches, rebatch_by_size
from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.storage import Location
from streamtally.workspace import scratch_folder

MAGIC = b"TOKPFOR1"
SHARD_TOKENS = 1 << 28
MANIFEST_SCHEMA = (
    "part int, number int, name string, n_docs bigint, n_tokens bigint, start bigint"
)
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<i8"), ("is_missing", "?")]
)
_FOOTER = struct.Struct("<qq8s")
_TOKENS_PER_READ = 1 << 21

# Document ids and token ids for a batch of consecutive documents.
TokenBatch = tuple[pa.Array, RaggedArray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
    percentile: float = BIT_WIDTH_PERCENTILE,
    shard_tokens: int = SHARD_TOKENS,
    range_bytes: int = RANGE_BYTES,
) -> None:
    """Write each document's token ids plus ``eos_token_id`` to a new folder in ``doc_id`` order.

    Each task streams one id range into shards of up to roughly ``shard_tokens`` tokens. Shards are
    renamed into place once complete. Task retries are idempotent: they write the same bytes under
    the same name.

    Each row is a separate document, including duplicates, and null ids sort first. An empty text
    yields only the EOS token. Other columns are ignored; empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    base_uri = target.uri
    tokenizer_definition = read_tokenizer_file(tokenizer)

    def write_partition(batches: Batches) -> Batches:
        chunks = rebatch_by_size(batches, 2 * range_bytes)
        for shard_index, first_chunk in enumerate(chunks):
            partition_id, encode = (
                first_chunk["part"][0].as_py(),
                encoder_for(tokenizer_definition).encode,
            )
            token_batches = (
                (chunk["doc_id"], append_eos_token(encode(chunk["text"]), eos_token_id))
                for chunk in itertools.chain([first_chunk], chunks)
            )
            name = f"tokens-{partition_id:05d}-{shard_index:05d}.pfor"
            counts = _write_shard(
                f"{base_uri}/{name}", token_batches, shard_tokens, percentile
            )
            entry = {
                "part": np.int32([partition_id]),
                "number": np.int32([shard_index]),
                "name": [name],
            }
            yield pa.record_batch(
                entry | {"n_docs": [counts[0]], "n_tokens": [counts[1]]}
            )

    schema = MANIFEST_SCHEMA.removesuffix(", start bigint")
    with scratch_folder(spark, "shards") as scratch:
        shards = materialize_and_clean_shuffles(
            map_batches(
                range_partition_by_id(docs, range_bytes), write_partition, schema
            ),
            scratch,
        )
        order = [F.col("part"), F.col("number")]
        manifest = with_preceding_aggregates(
            shards, [], order, sums={"start": F.col("n_tokens")}
        )
        manifest.write.parquet(str(target / "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset as one ``(doc_id, start, n_tokens, token_ids)`` row per document.

    ``start`` is the document's global token offset, and ``token_ids`` holds little-endian
    32-bit integers.
    """
    source = Location(spark, folder)
    base_uri = source.uri
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(str(source / "manifest"))

    def read_shards(batches: Batches) -> Batches:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            fs, path = FileSystem.from_uri(f"{base_uri}/{entry['name']}")
            with fs.open_input_file(path) as file:
                yield from ShardReader(file).documents(entry["start"])

    n_partitions = (manifest.agg(F.max("part")).first()[0] or 0) + 1
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return map_batches(
        manifest.repartitionById(n_partitions, "part"), read_shards, schema
    )


class ShardReader:
    """Reader for an open shard file. Training data loaders can use it without Spark."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, footer_offset)
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a whole shard of token ids")
        self._file = file
        self.n_tokens, self.n_docs, _ = _FOOTER.unpack(footer)
        self._documents_at = footer_offset - self.n_docs * _DOCUMENT_DTYPE.itemsize
        self._index_at = self._documents_at - 8 * (
            math.ceil(self.n_tokens / BLOCK_SIZE) + 1
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"no tokens {start} to {stop} among {self.n_tokens}")
        start_block = start // BLOCK_SIZE
        stop_block = math.ceil(stop / BLOCK_SIZE)
        index = self._read(
            "<i8", self._index_at + 8 * start_block, stop_block - start_block + 1
        )
        compressed = self._read("u1", index[0], index[-1] - index[0])
        values = decode_blocks(RaggedArray(compressed, index - index[0]))
        return values[
            start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE
        ]

    def documents(self, token_offset: int = 0) -> Batches:
        doc_table = self._read(_DOCUMENT_DTYPE, self._documents_at, self.n_docs)
        offsets = lengths_to_offsets(doc_table["n_tokens"])
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _TOKENS_PER_READ, prepend=-1)
        )
        for start, stop in itertools.pairwise([*batch_starts, self.n_docs]):
            rows = doc_table[start:stop]
            bounds = offsets[start : stop + 1]
            token_ids = RaggedArray(
                self.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        rows["doc_id"].copy(), mask=rows["is_missing"].copy()
                    ),
                    "start": token_offset + bounds[:-1],
                    "n_tokens": token_ids.lengths,
                    "token_ids": token_ids.to_binary(),
                }
            )

    def _read(self, dtype: np.dtype | str, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype
        )


def _write_shard(
    uri: str, batches: Iterator[TokenBatch], target_tokens: int, percentile: float
) -> tuple[int, int]:
    """Write batches until the shard reaches ``target_tokens``; return ``(n_docs, n_tokens)``."""
    block_sizes, doc_tables, n_tokens = [], [], 0
    with _atomic_write(uri) as file:

        def write_blocks(values: np.ndarray) -> None:
            blocks = encode_blocks(values, percentile)
            file.write(blocks.values)
            block_sizes.append(blocks.lengths)

        buffer = np.zeros(0, np.int32)
        for doc_ids, token_ids in batches:
            fields = [doc_ids.fill_null(0), token_ids.lengths, doc_ids.is_null()]
            doc_tables.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
            buffer = np.concatenate([buffer, token_ids.values])
            full_blocks, buffer = np.split(
                buffer, [len(buffer) // BLOCK_SIZE * BLOCK_SIZE]
            )
            write_blocks(full_blocks)
            n_tokens += len(token_ids.values)
            if n_tokens >= target_tokens:
                break
        write_blocks(buffer)
        n_docs = sum(map(len, doc_tables))
        file.write(
            lengths_to_offsets(np.concatenate(block_sizes)).astype("<i8").tobytes()
        )
        file.write(b"".join(table.tobytes() for table in doc_tables))
        file.write(_FOOTER.pack(n_tokens, n_docs, MAGIC))
    return n_docs, n_tokens


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a temporary file that is renamed to ``uri`` on success and deleted on failure."""
    fs, path = FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    try:
        with fs.open_output_stream(temp_path) as file:
            yield file
        fs.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
