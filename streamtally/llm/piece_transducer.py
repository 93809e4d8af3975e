"""A SentencePiece model as a cascade of weighted finite-state transducers over UTF-8 bytes.

- The normaliser rewrites characters and whitespace.
- The lexicon is the Kleene closure of a trie of pieces, plus one high-cost fallback arc per
  byte.
- The pair acceptor assigns a weight to each pair of adjacent pieces.

The input is composed with them in that order, and its token ids are the shortest path in the
tropical (min-plus) semiring. In a unigram model, a piece's weight is its negated score and pairs
have weight 0. BPE scores are merge ranks, so summing them is meaningless. Instead, BPE pieces have
weight 0, and a pair has weight 0 if it is compatible (BPE would not merge across its boundary)
and infinity otherwise. The only remaining path is the BPE tokenization (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from streamtally.llm.encoding import WordCache
from streamtally.llm.piece_model import PieceType, PieceModel
from streamtally.llm.piece_normaliser import normalise
from streamtally.llm.ragged import RaggedArray, lengths_to_offsets

_PAIR_CACHE_SLOTS = 2_097_143
_SEGMENT_BATCH_SIZE = 16_384
# Map the surrogates that ``surrogateescape`` produces for invalid UTF-8 bytes to U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceTransducer:
    def __init__(self, model: PieceModel):
        self._model = model
        self._kinds = np.array([piece.kind for piece in model.pieces])
        self._surfaces = RaggedArray.from_lists(
            [piece.surface for piece in model.pieces], np.uint8
        )
        self._is_mark = np.array(
            [(p.surface, p.kind) == (b" ", PieceType.NORMAL) for p in model.pieces]
        )
        self._junctions = _BpePairCache(model) if model.is_bpe else None
        normal_ids = np.flatnonzero(self._kinds == PieceType.NORMAL).tolist()
        self._weights = np.array(
            [0 if model.is_bpe else -piece.score for piece in model.pieces]
        )
        self._weights[self._kinds == PieceType.BYTE] = (
            self._weights[normal_ids].max() + 10
        )
        self._lexicon = _Lexicon(
            model, self._junctions.reachable if model.is_bpe else normal_ids
        )
        self._cache = WordCache(self._encode_segments)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids.

        Every path passes through the positions that no piece spans, so texts are split there and
        each distinct segment is encoded once.
        """
        text_bytes = normalise(self._model, texts.fill_null(""))
        is_boundary = np.ones(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = self._lexicon.separates(
            text_bytes.values[:-1], text_bytes.values[1:]
        )
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            RaggedArray(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        ids = self._cache(segments.dictionary).take(segments.indices.to_numpy())
        return ids.merged(np.searchsorted(boundaries, text_bytes.offsets))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode token ids to text. Out-of-vocabulary ids map to the unknown piece."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._kinds))
        unk_id = np.argmax(self._kinds == PieceType.UNKNOWN)
        ids = RaggedArray(
            np.where(in_vocab, ids.values, unk_id).astype(np.int64), ids.offsets
        )
        ids = ids.where(self._kinds[ids.values] != PieceType.CONTROL)
        if self._model.collapses_spaces:
            # Models that collapse spaces drop all leading word boundary markers.
            non_marker_counts = lengths_to_offsets(~self._is_mark[ids.values])
            ids = ids.where(
                non_marker_counts[1:] > non_marker_counts[ids.starts][ids.owners()]
            )
        first_ids = np.append(ids.values, unk_id)[ids.starts]
        strip_prefix = self._model.adds_prefix or self._model.collapses_spaces
        prefixes = np.where(
            strip_prefix & (self._kinds[first_ids] == PieceType.NORMAL), b" ", b""
        )
        content = (
            self._surfaces.take(ids.values).merged(ids.offsets).to_binary().to_pylist()
        )
        return pa.array(
            map(_decode_utf8, map(bytes.removeprefix, content, prefixes)), pa.string()
        )

    def _encode_segments(self, segments: pa.Array) -> RaggedArray:
        ids = RaggedArray.from_lists([], np.int32)
        for start in range(0, len(segments), _SEGMENT_BATCH_SIZE):
            batch = RaggedArray.from_bytes(
                segments[start : start + _SEGMENT_BATCH_SIZE]
            )
            ids = ids.followed_by(self._shortest_paths(batch))
        return ids

    def _shortest_paths(self, segments: RaggedArray) -> RaggedArray:
        """Run Viterbi search on all lattices at once, relaxing arcs in order of start position.

        One best incoming arc per position is enough even with pair constraints, because a prefix
        of a BPE tokenization is also the BPE tokenization of the text it covers.
        """
        starts, lengths, piece_ids = self._lexicon.arcs(segments)
        segment_indices = segments.owners()[starts]
        positions = starts - segments.offsets[segment_indices]
        order = np.argsort(
            positions.astype(np.min_scalar_type(positions.max())), kind="stable"
        )
        # A segment of n bytes has n + 1 states.
        sources = (starts + segment_indices)[order]
        lengths = lengths[order]
        piece_ids = piece_ids[order]
        state_offsets = segments.offsets + np.arange(len(segments) + 1)
        distance = np.full(state_offsets[-1], np.inf)
        distance[state_offsets[:-1]] = 0
        best_piece = np.full(state_offsets[-1], -1, np.int32)
        predecessors = np.zeros(state_offsets[-1], np.int64)
        for start, end in pairwise(lengths_to_offsets(np.bincount(positions)).tolist()):
            source = sources[start:end]
            piece = piece_ids[start:end]
            target = source + lengths[start:end]
            cost = distance[source] + self._weights[piece]
            improved = np.flatnonzero(cost < distance[target])
            if self._junctions:
                improved = improved[
                    self._junctions.stand(best_piece[source[improved]], piece[improved])
                ]
            target = target[improved]
            distance[target], best_piece[target] = cost[improved], piece[improved]
            predecessors[target] = source[improved]

        is_on_path = np.zeros(state_offsets[-1], bool)
        states = state_offsets[1:] - 1
        while len(states := states[best_piece[states] >= 0]):
            is_on_path[states] = True
            states = predecessors[states]
        return RaggedArray(best_piece, state_offsets).where(is_on_path)


class _Lexicon:
    """A trie of pieces with a byte fallback table. Arc i leads to state i + 1."""

    def __init__(self, model: PieceModel, piece_ids: list[int]):
        arcs, outputs = {}, {}
        self._separates = np.ones((256, 256), bool)
        self._separates[:, 0x80:0xC0] = False
        for piece_id in piece_ids:
            state, surface = 0, model.pieces[piece_id].surface
            for byte in surface:
                state = arcs.setdefault(256 * state + byte, len(arcs) + 1)
            outputs[state] = piece_id
            for pair in pairwise(surface):
                self._separates[pair] = False
        self._arcs = pd.Index(list(arcs))
        self._outputs = np.array(
            [outputs.get(state, -1) for state in range(len(arcs) + 1)]
        )
        byte_to_id = {
            p.surface[0]: i
            for i, p in enumerate(model.pieces)
            if p.kind == PieceType.BYTE
        }
        self._fallback = np.array([byte_to_id[byte] for byte in range(256)])

    def separates(self, left_bytes: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
        """Return whether each byte pair is safe to split: no piece or UTF-8 character spans it."""
        return self._separates.take(left_bytes.astype(np.uint16) << 8 | right_bytes)

    def arcs(self, segments: RaggedArray) -> tuple[np.ndarray, ...]:
        """Compose with the segments and return each arc's start offset, length and piece id."""
        starts = np.arange(len(segments.values))
        remaining_bytes = segments.offsets[1:][segments.owners()] - starts
        lattice_arcs = [(starts, np.ones_like(starts), self._fallback[segments.values])]
        states, depth = np.zeros_like(starts), 0
        while len(starts):
            states = (
                self._arcs.get_indexer(256 * states + segments.values[starts + depth])
                + 1
            )
            depth += 1
            piece_ids = self._outputs[states]
            matches = np.flatnonzero(piece_ids >= 0)
            lattice_arcs.append(
                (starts[matches], np.full(len(matches), depth), piece_ids[matches])
            )
            active = np.flatnonzero((states > 0) & (remaining_bytes[starts] > depth))
            starts, states = starts[active], states[active]
        return tuple(map(np.concatenate, zip(*lattice_arcs)))


class _BpePairCache:
    """A fixed-size cache of BPE pair compatibility, computed on demand."""

    def __init__(self, model: PieceModel):
        normal_pieces = {
            i: p for i, p in enumerate(model.pieces) if p.kind == PieceType.NORMAL
        }
        self._scores = {
            piece.surface.decode(): piece.score for piece in normal_pieces.values()
        }
        if not self._scores.keys() >= set("".join(self._scores)):
            raise ValueError("every character of a BPE piece must be a piece too")
        histories = {
            i: self._history(piece.surface.decode())
            for i, piece in normal_pieces.items()
        }
        self._histories = {
            piece_id: history for piece_id, history in histories.items() if history
        }
        self.reachable = list(self._histories)
        self._count = len(model.pieces)
        self._pairs = np.full(_PAIR_CACHE_SLOTS, -1)
        self._verdicts = np.zeros(_PAIR_CACHE_SLOTS, bool)

    def stand(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair is compatible (weight 0). A left id of -1 means start of input."""
        pair_keys = (left_ids.astype(np.int64) + 1) * self._count + right_ids
        slots = pair_keys % _PAIR_CACHE_SLOTS
        is_compatible = self._verdicts[slots]
        if len(cache_misses := np.flatnonzero(self._pairs[slots] != pair_keys)):
            codes, new_keys = pd.factorize(pair_keys[cache_misses])
            pair_ids = (new_keys // self._count - 1).tolist(), (
                new_keys % self._count
            ).tolist()
            results = np.fromiter(map(self._stands, *pair_ids), bool)
            is_compatible[cache_misses] = results[codes]
            slots, first_indices = np.unique(
                new_keys % _PAIR_CACHE_SLOTS, return_index=True
            )
            self._pairs[slots], self._verdicts[slots] = (
                new_keys[first_indices],
                results[first_indices],
            )
        return is_compatible

    def _history(self, text: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE step on a piece's text.

        Return an empty list if BPE merges cannot produce the piece.
        """
        symbols, steps = list(text), []
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores)
            if best_score == -math.inf:
                return []
            steps.append((symbols[0], symbols[-1], best_score))
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (text, text, -math.inf)]

    def _stands(self, left_id: int, right_id: int) -> bool:
        """Replay both merge histories by rank; return False if a cross-boundary merge comes first."""
        if left_id not in self._histories or right_id not in self._histories:
            return True
        left_steps = iter(self._histories[left_id])
        right_steps = iter(self._histories[right_id])
        (_, left_suffix, left_score), (right_prefix, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            cross_score = self._scores.get(left_suffix + right_prefix, -math.inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_suffix, left_score = next(left_steps)
            else:
                right_prefix, _, right_score = next(right_steps)


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
