"""Bottom-k sketches and near-duplicate detection for small groups of texts within one task."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamtally.llm.ragged import RaggedArray
from streamtally.llm.words import WordBatch

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Shingles ignore whitespace and ASCII case. A text shorter than ``shingle_words`` is a single
    shingle, and a text without words matches nothing. ``miss_rate`` bounds the false negative rate
    of one sketch comparison for a pair at the threshold; the rate falls steeply above it.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 < self.percent <= 100 and 0 < self.sketch_size <= 512
        ):
            raise ValueError(
                "shingles need a word, percent is 1 to 100 and sketch_size 1 to 512"
            )

    def least_hits(self, n_samples: int, percent: int) -> int:
        """Return a binomial lower bound on hits among ``n_samples`` random shingles.

        Each has a ``percent`` percent chance to hit. The bound fails with probability at most
        ``miss_rate``.
        """
        p = percent / 100
        pmf = (
            math.comb(n_samples, n) * p**n * (1 - p) ** (n_samples - n)
            for n in range(n_samples + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in itertools.accumulate(pmf))

    def words(self, texts: pa.Array) -> WordBatch:
        return WordBatch.of(pc.ascii_lower(texts))

    def hashed_sets(self, words: WordBatch) -> RaggedArray:
        return words.shingle_hashes(self.shingle_words).as_sets()

    def sketches(self, hashed_sets: RaggedArray) -> RaggedArray:
        bottom_k = RaggedArray.ranges(
            hashed_sets.starts, np.minimum(hashed_sets.lengths, self.sketch_size)
        )
        return RaggedArray(hashed_sets.values[bottom_k.values], bottom_k.offsets)

    def first_linked(self, texts: pa.Array, group_offsets: np.ndarray) -> np.ndarray:
        """Return the lowest index in each text's connected component, matching within groups.

        Sketches select candidate pairs, which are verified on exact shingles rather than hashes.
        """
        words = self.words(texts)
        sketches = self.sketches(self.hashed_sets(words))
        shingle_sets = words.shingle_codes(self.shingle_words).as_sets()
        roots = np.arange(len(texts))
        for rows in itertools.starmap(np.arange, itertools.pairwise(group_offsets)):
            is_candidate = self._likely(sketches.take(rows))
            candidates = np.flatnonzero(is_candidate.sum(axis=1) > 1)
            if len(candidates):
                rows = rows[candidates]
                overlaps = _count_pairwise_overlaps(shingle_sets.take(rows))
                union = overlaps.diagonal()[:, None] + overlaps.diagonal() - overlaps
                adjacency = is_candidate[np.ix_(candidates, candidates)] & (
                    100 * overlaps >= self.percent * union
                )
                roots[rows] = rows[_find_component_roots(adjacency)]
        return roots

    def _likely(self, sketches: RaggedArray) -> np.ndarray:
        """Return a mask of candidate pairs that share enough values in the sketch of their union.

        The union sketch holds their values up to the lower of their two cutoffs. Both sketches
        are complete in that range, so it is a uniform sample of the union.
        """
        is_full = sketches.lengths == self.sketch_size
        cutoffs = np.where(
            is_full, sketches.values[sketches.offsets[1:] - 1], 2**63 - 1
        )
        n_below = np.stack(
            [sketches[i].searchsorted(cutoffs, "right") for i in range(len(cutoffs))]
        )
        overlaps = _count_pairwise_overlaps(sketches)
        return overlaps >= self._hits_by_draws[n_below + n_below.T - overlaps]

    @cached_property
    def _hits_by_draws(self) -> np.ndarray:
        sample_sizes = range(2 * self.sketch_size + 1)
        return np.array(
            [max(self.least_hits(size, self.percent), 1) for size in sample_sizes]
        )


def _count_pairwise_overlaps(sets: RaggedArray) -> np.ndarray:
    """Return pairwise intersection sizes. Each incidence matrix column is a posting list."""
    order = np.argsort(sets.values)
    is_repeat = np.diff(sets.values[order]) == 0
    equals_previous = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_previous | equals_next
    rows = sets.owners()[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    counts = np.zeros((len(sets), len(sets)), np.int64)
    chunk_width = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*columns.searchsorted([start, start + chunk_width]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(counts, sets.lengths)
    return counts


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
