"""Pack documents in order into training sequences, choosing split points by dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.encoding import (
    EOS_TOKEN_ID,
    BatchEncoder,
    encoder_for,
    read_tokenizer_file,
    append_eos_token,
)
from streamtally.llm.ragged import RaggedArray
from streamtally.llm.ranges import RANGE_BYTES, range_partition_by_id
from streamtally.llm.tasks import Batches, map_batches, rebatch_by_size

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, token_ids binary"
)
_SEQUENCES_PER_RANGE = 1 << 32


@dataclass(frozen=True)
class Packing:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    Cuts at document boundaries have no penalty. A sentence longer than ``long_sentence`` tokens or
    the sequence length may also be cut every ``truncation_step`` tokens.
    """

    length: int = 2048
    sentence_penalty: int = 16
    truncation_penalty: int = 128
    long_sentence: int = 256
    truncation_step: int = 32
    end_id: int = EOS_TOKEN_ID

    def __post_init__(self):
        if min(self.length, self.long_sentence, self.truncation_step) < 1:
            raise ValueError("lengths must be positive")


def pack_documents(
    docs: DataFrame,
    config: Packing = Packing(),
    tokenizer: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences in ``doc_id`` order.

    Each document is tokenized and gets an EOS token, so an empty one yields a one-token piece.
    Each piece has its ``start`` in the document, its ``offset`` in the sequence, and its
    ``token_ids`` as little-endian 32-bit integers. Sequence ids are increasing but not consecutive.

    The corpus is range-partitioned by id in one shuffle, and cuts are optimal within each batch of
    up to twice ``range_bytes`` of text. Every row is packed as a separate document, including
    duplicates, and null ids sort first. Other columns are ignored; empty input gives empty output.
    """
    definition = read_tokenizer_file(tokenizer)

    def pack_partition(batches: Batches) -> Batches:
        next_id = 0
        for batch in rebatch_by_size(batches, 2 * range_bytes):
            next_id = max(next_id, batch["part"][0].as_py() * _SEQUENCES_PER_RANGE)
            ids, sentence_ends = _encode(
                batch["text"], encoder_for(definition), config.end_id
            )
            positions, penalties = _find_candidate_cuts(
                ids.offsets, sentence_ends, config
            )
            cuts = np.array(
                find_optimal_cuts(positions.tolist(), penalties.tolist(), config.length)
            )
            yield _build_piece_batch(batch["doc_id"], ids, cuts, next_id)
            next_id += len(cuts) - 1

    return map_batches(
        range_partition_by_id(docs, range_bytes), pack_partition, PIECE_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, length: int = Packing.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training sequences: ``(sequence_id, doc_ids, n_tokens, token_ids)``.

    A sequence is padded to ``length`` unless its own length is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    n_tokens = F.col("n_tokens")
    ids = F.aggregate("parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(length).cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            n_tokens,
            F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
                "token_ids"
            ),
        )
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost cut ``positions`` in ascending order, including the first and last.

    The cost of a sequence from candidate i to candidate j is its padding plus the penalty of j, so

        cost[j] = length - positions[j] + penalties[j] + min(cost[i] + positions[i])

    over all i at most ``length`` tokens before j. A monotonic queue gives this sliding-window
    minimum in amortized constant time. Ties go to the later cut, so earlier sequences fill first.
    """
    queue = deque([(positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        window_start = positions[index] - length
        while positions[queue[0][1]] < window_start:
            queue.popleft()
        min_cost, predecessors[index] = queue[0]
        cost = min_cost + length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _encode(
    texts: pa.Array, encoder: BatchEncoder, eos_id: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each document's token ids and the offsets of sentence or line ends within documents."""
    text_bytes = RaggedArray.from_bytes(texts)
    space_positions = np.flatnonzero(text_bytes.values[1:] <= ord(" ")) + 1
    space_bytes = text_bytes.values[space_positions]
    prev_bytes = text_bytes.values[space_positions - 1]
    ends_sentence = np.isin(prev_bytes, list(b".!?")) & np.isin(
        space_bytes, list(b" \t")
    )
    ends_line = (
        (prev_bytes > ord(" "))
        & (prev_bytes < 128)
        & np.isin(space_bytes, list(b"\r\n"))
    )
    boundaries = np.union1d(
        text_bytes.offsets, space_positions[ends_sentence | ends_line]
    )
    sentences = encoder.encode_pieces(
        RaggedArray(text_bytes.values, boundaries).to_binary().view(pa.string())
    )
    ids = sentences.merged(np.searchsorted(boundaries, text_bytes.offsets))
    sentence_ends = np.setdiff1d(sentences.offsets, ids.offsets)
    n_preceding_eos = np.searchsorted(ids.offsets, sentence_ends) - 1
    return append_eos_token(ids, eos_id), sentence_ends + n_preceding_eos


def _find_candidate_cuts(
    document_ends: np.ndarray, sentence_ends: np.ndarray, config: Packing
) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.union1d(document_ends, sentence_ends)
    lengths = np.diff(boundaries)
    step = min(config.truncation_step, config.length)
    is_long = lengths > min(config.long_sentence, config.length)
    steps = RaggedArray.ranges(np.ones_like(lengths), is_long * ((lengths - 1) // step))
    cuts_by_type = (
        document_ends,
        sentence_ends,
        boundaries[steps.owners()] + steps.values * step,
    )
    penalties = (0, config.sentence_penalty, config.truncation_penalty)
    positions = np.concatenate(cuts_by_type)
    order = np.argsort(positions)
    return positions[order], np.repeat(penalties, list(map(len, cuts_by_type)))[order]


def _build_piece_batch(
    doc_ids: pa.Array, ids: RaggedArray, cuts: np.ndarray, first_id: int
) -> pa.RecordBatch:
    pieces = RaggedArray(ids.values, np.union1d(ids.offsets, cuts))
    doc_indices = np.searchsorted(ids.offsets, pieces.starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, pieces.starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": pieces.starts - ids.offsets[doc_indices],
            "length": pieces.lengths,
            "doc_tokens": ids.lengths[doc_indices],
            "sequence_id": first_id + sequence_indices,
            "offset": pieces.starts - cuts[sequence_indices],
            "token_ids": pieces.to_binary(),
        }
    )
