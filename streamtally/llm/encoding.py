"""Batch tokenization with the tokenizers library, caching each word's token ids per worker."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from streamtally.llm.ragged import RaggedArray
from streamtally.llm.words import WordBatch

WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
WORD_CACHE_SIZE = 1_500_000

_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]*$"
_TRAILING_PUNCTUATION = ".,;:!?"
# Text fragments used to detect how a tokenizer handles case, punctuation and whitespace.
_PROBE_TEXTS = (
    "It's",
    " Déjà",
    " vu,",
    "  said\tANNA.",
    "\n\n12",
    " (twelve)",
    " times?!",
    "\r\nYes ",
)


def read_tokenizer_file(path: str | None, default_name: str = WORD_TOKENIZER) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``.

    The file is read on the driver and shipped to the executors with the tasks.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class WordCache:
    """Cache of token ids for distinct strings that calls ``encode`` on cache misses.

    When full, it retains the oldest half of its entries, since frequent words tend to appear first.
    """

    def __init__(
        self, encode: Callable[[pa.Array], RaggedArray], capacity: int = WORD_CACHE_SIZE
    ):
        self._encode = encode
        self._capacity = capacity
        self._known = pa.array([], pa.binary())
        self._ids = RaggedArray.from_lists([], np.int32)

    def __call__(self, distinct_words: pa.Array) -> RaggedArray:
        lookup_keys = distinct_words.cast(pa.binary())
        hits = pc.index_in(self._known, value_set=lookup_keys)
        cache_indices = np.full(len(lookup_keys), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        ids = self._ids.followed_by(self._encode(distinct_words.take(misses)))
        cache_keys = pa.concat_arrays([self._known, lookup_keys.take(misses)])
        num_retained = (
            len(cache_keys)
            if len(cache_keys) <= self._capacity
            else self._capacity // 2
        )
        self._known = cache_keys[:num_retained]
        self._ids = RaggedArray(
            ids.values[: ids.offsets[num_retained]], ids.offsets[: num_retained + 1]
        )
        return ids.take(cache_indices)


class BatchEncoder:
    """Batch encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer drops whitespace, ignores case and splits punctuation from letters, texts are
    encoded word by word through a cache. Otherwise they are passed to the tokenizer unchanged.
    """

    def __init__(self, definition: bytes):
        # Default to a single thread, since Spark allocates the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._directly)
        probe = pa.array(["".join(_PROBE_TEXTS)])
        expected = self._directly(probe).values
        self._by_words_is_right = np.array_equal(self._by_words(probe).values, expected)
        self._cuts_are_right = np.array_equal(
            self._directly(pa.array(_PROBE_TEXTS)).values, expected
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        return (
            self._by_words(texts) if self._by_words_is_right else self._directly(texts)
        )

    def encode_pieces(self, chunks: pa.Array) -> RaggedArray:
        """Encode text chunks that were split at the start of a whitespace run."""
        if not self._cuts_are_right:
            raise ValueError(
                "the tokenizer must start a new pre-token where white space begins"
            )
        return self.encode(chunks)

    def _directly(self, texts: pa.Array) -> RaggedArray:
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        batches = (
            texts[start : start + 256].to_pylist()
            for start in range(0, len(texts), 256)
        )
        return RaggedArray.from_lists(
            [encoding.ids for batch in batches for encoding in encode(batch)], np.int32
        )

    def _by_words(self, texts: pa.Array) -> RaggedArray:
        words = WordBatch.of(texts)
        is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD_PATTERN)
        normalized = pc.if_else(is_plain, pc.utf8_lower(words.distinct), words.distinct)
        stripped = pc.if_else(
            is_plain, pc.ascii_rtrim(normalized, _TRAILING_PUNCTUATION), normalized
        )
        word_bytes = RaggedArray.from_bytes(normalized)
        segment_offsets = np.repeat(word_bytes.offsets, 2)[:-1]
        segment_offsets[1::2] += pc.binary_length(stripped).to_numpy()
        segments = (
            RaggedArray(word_bytes.values, segment_offsets)
            .to_binary()
            .view(pa.string())
            .dictionary_encode()
        )
        segment_token_ids = self._cache(segments.dictionary).take(
            segments.indices.to_numpy()
        )
        word_token_ids = segment_token_ids.merged(np.arange(0, len(segment_offsets), 2))
        return word_token_ids.take(words.codes.values).merged(words.codes.offsets)


@functools.lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> BatchEncoder:
    """Return the worker's shared encoder, whose word cache persists across tasks."""
    return BatchEncoder(definition)


def append_eos_token(ids: RaggedArray, eos_token_id: int) -> RaggedArray:
    values = np.insert(ids.values, ids.offsets[1:], eos_token_id)
    return RaggedArray(values, ids.offsets + np.arange(len(ids) + 1))
