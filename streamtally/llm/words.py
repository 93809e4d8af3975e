"""Word tokenization and shingle hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from streamtally.llm.ragged import RaggedArray

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words. ``codes`` has one row per text, with indices into ``distinct``."""

    codes: RaggedArray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(), tokens.offsets.to_numpy().astype(np.int64)
        )
        # Leading or trailing whitespace produces an empty token.
        empty_code = encoded.dictionary.index("").as_py()
        return cls(
            codes.where(codes.values != empty_code) if empty_code >= 0 else codes,
            encoded.dictionary,
        )

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes.values]

    def joined(self, codes: RaggedArray) -> pa.Array:
        """Decode each row of word codes into a space-separated string."""
        offsets = pa.array(codes.offsets, pa.int32())
        word_lists = pa.ListArray.from_arrays(offsets, self.distinct.take(codes.values))
        return pc.binary_join(word_lists, " ")

    def shingles(self, size: int) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's shingle offsets into the flattened words, and the shingle lengths.

        A text with fewer than ``size`` words has one shingle; a text with no words has none.
        """
        n_words = self.codes.lengths
        counts = np.maximum(n_words - size + 1, n_words > 0)
        lengths = np.repeat(np.minimum(n_words, size), counts)
        return RaggedArray.ranges(self.codes.starts, counts), lengths

    def shingle_hashes(self, size: int) -> RaggedArray:
        """Return a non-negative 63-bit hash of each shingle, stable across batches."""
        starts, lengths = self.shingles(size)
        hashes = RollingHasher(self.hashes()).of(starts.values, starts.values + lengths)
        return RaggedArray((hashes >> np.uint64(1)).view(np.int64), starts.offsets)

    def shingle_codes(self, size: int) -> RaggedArray:
        """Return a collision-free integer code for each shingle, valid only within this batch."""
        starts, lengths = self.shingles(size)
        codes = self.codes.values[starts.values].astype(np.int64)
        for offset in range(1, size):
            word_codes = self.codes.values.take(starts.values + offset, mode="clip")
            codes = refine(codes, np.where(offset < lengths, word_codes + 1, 0))
        return RaggedArray(codes, starts.offsets)


class RollingHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _HASH_BASE).cumprod(), out=self._sums[1:]
        )
        self._scales = np.full(len(hashes) + 1, _HASH_BASE_INVERSE).cumprod()

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix_bits((self._sums[ends] - self._sums[starts]) * self._scales[starts])


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so each input bit affects all output bits."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ (values >> np.uint64(shift))) * multiplier
    return values ^ (values >> np.uint64(31))


def refine(classes: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Factorize the element-wise pairs of two arrays of non-negative 31-bit integers."""
    return pd.factorize((classes.astype(np.int64) << 32) | by)[0]
