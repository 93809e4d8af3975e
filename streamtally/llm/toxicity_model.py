"""Toxicity model: feature extraction, scoring and training.

Each word is fed to the recurrent network as its word embedding concatenated with the sum of its
prefix and suffix embeddings, so the model generalizes to unseen forms of known stems. Texts are
split into overlapping windows and scored with a noisy-OR over the top-k windows. One toxic passage
is therefore enough, several borderline passages add up, and length alone is not penalized.

Labels are per document, but the toxic span is often two words in a thousand. Training therefore
first selects the few features that explain the labels and initializes their embeddings from that
evidence. The network and embeddings are then trained by gradient descent on the current top-k
windows.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from streamtally.llm.ragged import RaggedArray, lengths_to_offsets
from streamtally.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from streamtally.llm.words import RollingHasher, WordBatch, mix_bits

_PREFIX_LENGTHS = range(2, 11)
_SUFFIX_LENGTHS = range(3, 6)
_WINDOW_BATCH_SIZE = 512
_DEDUP_SHINGLE_WORDS = 3
# Evidence is smoothed with this many non-toxic pseudo-documents per feature. To keep its evidence,
# a feature must ultimately explain more than _MIN_SUPPORT toxic documents.
_EVIDENCE_SMOOTHING = 2.0
_MIN_SUPPORT = 1.0
# A feature keeps its evidence even if others explain the same documents, provided this fraction of
# them is toxic and the count is significant (p-value below one in a few hundred thousand).
_PLAIN_SHARE = 0.9
_PLAIN_NATS = 13.0
_EVIDENCE_STEPS = 100
_EVIDENCE_SCALE = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters. Window size and stride are in words."""

    window: int = 32
    stride: int = 24
    worst_windows: int = 4
    embedding_size: int = 8
    hidden_size: int = 12
    max_features: int = 65_536
    passes: int = 2
    steps_per_pass: int = 100
    batch_size: int = 48
    rate: float = 0.01
    embedding_rate: float = 0.02
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("windows must cover the text: 0 < stride <= window")


class TextWindows:
    """Sliding windows over a batch of texts. A blank text gets one window with one unknown word."""

    def __init__(self, texts: pa.Array, config: TrainingConfig):
        words = WordBatch.of(texts)
        terms = pc.utf8_lower(
            pc.utf8_trim(words.distinct, string.punctuation)
        ).dictionary_encode()
        self.distinct = terms.dictionary
        self.words = RaggedArray(
            terms.indices.to_numpy()[words.codes.values], words.codes.offsets
        )
        excess_words = np.maximum(self.words.lengths - config.window, 0)
        window_ids = RaggedArray.ranges(
            np.zeros_like(excess_words), 1 - (-excess_words // config.stride)
        )
        self.owners = window_ids.owners()
        self._bounds = window_ids.offsets
        self._ranks = np.arange(config.worst_windows)
        self.starts = window_ids.values * config.stride
        self._steps = np.arange(config.window)[:, None]
        self._codes = np.append(self.words.values, np.int32(len(self.distinct)))

    def codes(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the given windows' word codes, shaped (step, window), and a non-padding mask."""
        text_ids = self.owners[window_ids]
        positions = self.words.offsets[text_ids] + self.starts[window_ids] + self._steps
        is_word = positions < self.words.offsets[text_ids + 1]
        return self._codes[np.where(is_word, positions, -1)], is_word | (
            self._steps == 0
        )

    def lots(self) -> list[slice]:
        batch_starts = range(0, len(self.owners), _WINDOW_BATCH_SIZE)
        return [slice(start, start + _WINDOW_BATCH_SIZE) for start in batch_starts]

    def worst(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-scoring window indices, shaped (text, rank), and a mask of valid ranks."""
        positions = self._bounds[:-1, None] + self._ranks
        ranked = np.lexsort((-scores, self.owners))
        return ranked.take(positions, mode="clip"), positions < self._bounds[1:, None]

    def features(self) -> np.ndarray:
        """Return word and affix hashes, shaped (feature, distinct word), with 0 where absent.

        The first row hashes the whole word. An extra all-zero last column represents padding.
        """
        code_points = np.frombuffer(
            "".join(self.distinct.to_pylist()).encode("utf-32-le"), "<u4"
        )
        hasher = RollingHasher(mix_bits(code_points.astype(np.uint64) + np.uint64(1)))
        offsets = lengths_to_offsets(pc.utf8_length(self.distinct).to_numpy())
        starts, ends = offsets[:-1], offsets[1:]
        spans = [(1, starts, ends)]
        spans += [(2, starts, starts + length) for length in _PREFIX_LENGTHS]
        spans += [(3, ends - length, ends) for length in _SUFFIX_LENGTHS]
        hashes = np.zeros((len(spans), len(offsets)), np.uint64)
        for row, (kind, span_starts, span_ends) in zip(hashes, spans):
            valid = np.flatnonzero((span_starts >= starts) & (span_ends <= ends))
            row[valid] = hasher.of(span_starts[valid], span_ends[valid]) + np.uint64(
                kind
            )
        return hashes


@dataclass
class ToxicityModel:
    """Toxicity classifier. ``embeddings`` has one row per feature plus a final all-zero row."""

    training: TrainingConfig
    features: np.ndarray
    embeddings: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        sample_weights: np.ndarray,
        config: TrainingConfig,
    ) -> ToxicityModel:
        """Train on a weighted sample, where each text represents ``sample_weights`` documents."""
        rng = np.random.default_rng(config.seed)
        weights = init_weights(2 * config.embedding_size, config.hidden_size, rng)
        prior = (sample_weights @ is_toxic + 0.01) / (sample_weights.sum() + 1)
        weights["output_bias"][:] = np.log(prior / (1 - prior))
        if is_toxic.all() or not is_toxic.any():
            zero_embeddings = np.zeros((1, config.embedding_size), np.float32)
            return cls(config, np.zeros(0, np.uint64), zero_embeddings, weights)

        windows = TextWindows(texts, config)
        hashes = windows.features()
        unique_ids = _deduplicate_examples(texts, is_toxic)
        features, evidence = _build_vocabulary(
            windows.words.take(unique_ids),
            hashes,
            is_toxic[unique_ids],
            sample_weights[unique_ids],
            config.max_features,
        )
        embeddings = np.zeros((len(features) + 1, config.embedding_size), np.float32)
        embeddings[:-1, 0] = _EVIDENCE_SCALE * evidence
        model = cls(config, features, embeddings, weights)
        model._descend(
            windows,
            model._rows(hashes),
            is_toxic,
            sample_weights / sample_weights.mean(),
            rng,
        )
        return model

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity probability and the word offset of its top-scoring window."""
        windows = TextWindows(texts, self.training)
        logits = self._logits(windows, self._vectors(self._rows(windows.features())))
        top_windows, is_valid = windows.worst(logits)
        return (
            _noisy_or(logits[top_windows], is_valid),
            windows.starts[top_windows[:, 0]],
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        """Map feature hashes to embedding row indices. Unknown features map to -1, the zero row."""
        return np.stack(
            [self._index.get_indexer(row).astype(np.int32) for row in hashes]
        )

    def _vectors(self, feature_ids: np.ndarray) -> np.ndarray:
        word_ids, *affix_ids = feature_ids
        affix_vectors = sum(self.embeddings.take(ids, axis=0) for ids in affix_ids)
        return np.concatenate(
            [self.embeddings.take(word_ids, axis=0), affix_vectors], axis=-1
        )

    def _logits(self, windows: TextWindows, vectors: np.ndarray) -> np.ndarray:
        forward_passes = (
            ForwardPass(self.weights, vectors.take(codes, axis=0).swapaxes(1, 2), mask)
            for codes, mask in map(windows.codes, windows.lots())
        )
        return np.concatenate([forward.logits for forward in forward_passes])

    def _descend(
        self,
        windows: TextWindows,
        feature_ids: np.ndarray,
        is_toxic: np.ndarray,
        sample_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        config = self.training
        optimizer = Adam(self.weights)
        evidence = self._vectors(feature_ids).sum(axis=1)
        scores = np.concatenate(
            [evidence[windows.codes(batch)[0]].sum(0) for batch in windows.lots()]
        )
        for epoch in range(config.passes):
            if epoch:
                scores = self._logits(windows, self._vectors(feature_ids))
            top_windows, is_valid = windows.worst(scores)
            for _ in range(config.steps_per_pass):
                text_ids = rng.integers(len(top_windows), size=config.batch_size)
                codes, mask = windows.codes(top_windows[text_ids].ravel())
                input_ids = feature_ids[:, codes]
                forward = ForwardPass(
                    self.weights, self._vectors(input_ids).swapaxes(1, 2), mask, True
                )
                logits = forward.logits.reshape(len(text_ids), -1)
                errors = 1 - is_toxic[text_ids] / np.maximum(
                    _noisy_or(logits, is_valid[text_ids]), 1e-6
                )
                errors *= sample_weights[text_ids] / len(text_ids)
                logit_grads = errors[:, None] * sigmoid(logits) * is_valid[text_ids]
                weight_grads, input_grads = forward.gradients(
                    logit_grads.ravel().astype(np.float32)
                )
                optimizer.step(weight_grads, config.rate / 2**epoch)
                self._move_embeddings(
                    input_ids, config.embedding_rate * input_grads.swapaxes(1, 2)
                )

    def _move_embeddings(
        self, feature_ids: np.ndarray, scaled_grads: np.ndarray
    ) -> None:
        kinds, *positions = np.nonzero(feature_ids >= 0)
        split_grads = scaled_grads.reshape(*scaled_grads.shape[:2], 2, -1)
        updates = split_grads[(*positions, np.minimum(kinds, 1))]
        known_ids = feature_ids[feature_ids >= 0]
        for column, update in zip(self.embeddings.T, updates.T):
            np.subtract.at(column, known_ids, update)


def _noisy_or(logits: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the probability, per row, that at least one window is toxic."""
    return -np.expm1(-(np.logaddexp(0, logits.astype(np.float64)) * mask).sum(axis=1))


def _deduplicate_examples(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return the indices of texts that are not near-duplicates of an earlier text in their class.

    Texts match if they share their minimum or maximum shingle hash. Without deduplication, every
    rare word in a frequently copied toxic text would count as evidence.
    """
    hashes = WordBatch.of(texts).shingle_hashes(_DEDUP_SHINGLE_WORDS).as_sets()
    padded = np.append(hashes.values, 0)
    is_duplicate = np.zeros(len(texts), bool)
    for positions in (hashes.starts, hashes.offsets[1:] - 1):
        signatures = np.where(hashes.lengths > 0, padded[positions], 0)
        is_duplicate |= pd.MultiIndex.from_arrays([signatures, is_toxic]).duplicated()
    return np.flatnonzero(~is_duplicate)


def _build_vocabulary(
    words: RaggedArray,
    hashes: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top feature hashes and their evidence, ranked by evidence and then frequency."""
    sample_weights = sample_weights / sample_weights[is_toxic].mean()
    prior = is_toxic.sum() / sample_weights.sum()
    significance_threshold = _PLAIN_NATS / -np.log(is_toxic.mean())
    words = words.as_sets()
    vocab = []
    totals = []
    evidence_floors = []
    candidates = []
    candidate_texts = []
    for row in hashes:
        codes, uniques = pd.factorize(row)
        occurrences = RaggedArray(codes.astype(np.int32)[words.values], words.offsets)
        feature_sets = occurrences.as_sets()
        total, toxic_count, doc_count = (
            np.bincount(
                feature_sets.values, weight[feature_sets.owners()], len(uniques)
            )
            for weight in (sample_weights, is_toxic, np.ones(len(sample_weights)))
        )
        is_eligible = (doc_count > 1) & (uniques != 0)
        is_candidate = is_eligible & (
            toxic_count > prior * total + np.sqrt(prior * total) + _MIN_SUPPORT
        )
        is_significant = (toxic_count > significance_threshold) & (
            toxic_count >= _PLAIN_SHARE * total
        )
        evidence_floors.append(
            (is_significant * toxic_count / (total + _EVIDENCE_SMOOTHING))[is_eligible]
        )
        # From here on, count an affix once per distinct word containing it, not once per text.
        feature_ids = occurrences.values
        text_ids = occurrences.owners()
        mask = is_candidate[feature_ids] & is_toxic[text_ids]
        candidates.append(
            sum(map(len, vocab)) + (is_eligible.cumsum() - 1)[feature_ids[mask]]
        )
        candidate_texts.append(text_ids[mask])
        vocab.append(uniques[is_eligible])
        totals.append(
            np.bincount(feature_ids, sample_weights[text_ids], len(uniques))[
                is_eligible
            ]
        )
    vocab, totals, candidates, candidate_texts = map(
        np.concatenate, (vocab, totals, candidates, candidate_texts)
    )
    evidence = np.maximum(
        np.concatenate(evidence_floors),
        _estimate_evidence(candidates, candidate_texts, totals, prior / 20),
    )
    top_ids = np.lexsort((vocab, -totals, -evidence))[:max_features]
    return vocab[top_ids], evidence[top_ids]


def _estimate_evidence(
    features: np.ndarray, texts: np.ndarray, totals: np.ndarray, leak_prob: float
) -> np.ndarray:
    """Estimate the probability that each feature alone makes a document toxic.

    ``features`` and ``texts`` list occurrences in toxic documents; ``totals`` counts occurrences in
    all documents. Fits a noisy-OR model by expectation-maximization, so a feature that only
    co-occurs with a truly toxic one is explained away and gets zero evidence.
    """
    candidates, features = np.unique(features, return_inverse=True)
    smoothed_totals = totals[candidates] + _EVIDENCE_SMOOTHING
    probs = np.full(len(candidates), 0.01)
    for step in range(_EVIDENCE_STEPS):
        nontoxic_probs = (1 - leak_prob) * np.exp(
            np.bincount(texts, np.log1p(-probs)[features])
        )
        support = probs * np.bincount(
            features, (1 / (1 - nontoxic_probs))[texts], len(candidates)
        )
        penalty = _MIN_SUPPORT * min(2 * step / _EVIDENCE_STEPS, 1) ** 3
        probs = np.maximum(support - penalty, 0) / smoothed_totals
        is_active = probs[features] > 0
        features = features[is_active]
        texts = texts[is_active]
    return np.bincount(candidates, probs, len(totals))
