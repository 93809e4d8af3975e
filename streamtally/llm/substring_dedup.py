"""Exact substring deduplication using winnowed anchors and seed-and-extend matching.

1. Seed. Every window of ``min_words`` words selects its minimum-hash n-gram of ``anchor_words``
   words as its anchor (Schleimer et al., "Winnowing", 2003). Identical windows select the same
   anchor, so no duplicate is missed, yet only about one position in twelve is shuffled. The
   windows that selected an anchor form its context, whose hash is the ``stretch`` column.
2. Join. Seeds whose anchor occurs only once are dropped. Seeds that also share a context hash
   match in full, so only one representative is processed further.
3. Extend. When an anchor occurs in different contexts, their words are fetched and all contexts
   are extended together, word by word in both directions, which avoids pairwise comparisons.
4. Merge. Matches of at least ``min_words`` are merged into maximal duplicate spans per document.

An anchor with too many distinct contexts for one task is reseeded with full windows instead,
which need no extension and are counted like the seeds in step 2.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_key,
    select_texts,
    deduplicate_by_key,
)
from streamtally.llm.ragged import RaggedArray
from streamtally.llm.shuffles import salted_join, materialize_and_clean_shuffles
from streamtally.llm.tasks import (
    Batches,
    map_batches,
    rebatch_by_size,
    rebatch_by_key,
    with_columns,
)
from streamtally.llm.words import WORD_PATTERN, RollingHasher, WordBatch, refine
from streamtally.workspace import scratch_folder

_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
_SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int"
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Seeding:
    """``min_words`` is the minimum duplicate length. The other fields only affect performance."""

    min_words: int = 35
    anchor_words: int = 12
    stretches_per_task: int = 256

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be between 1 and min_words")

    @property
    def reach(self) -> int:
        """The number of words by which a match must extend beyond its anchor."""
        return self.min_words - self.anchor_words


def remove_duplicate_substrings(
    docs: DataFrame, config: Seeding = Seeding()
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once.

    Words are compared exactly, duplicates within a document count, and all occurrences are
    removed. Returns every row with its columns, the shortened ``text``, the original ``n_words``,
    ``n_removed``, and ``repeats`` (the removed word ranges). These overwrite input columns of the
    same names.

    Retained words keep their trailing whitespace, and texts without duplicates, including nulls,
    are unchanged. Each row is a separate document even if its id is null or repeated, so identical
    rows are duplicates of each other. Empty input produces empty output.
    """
    key_columns = [column.alias(name) for name, column in row_key().items()]
    spans_df = _find_duplicate_spans(
        select_texts(docs).select(*key_columns, "text"), config
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"), *key_columns, F.spark_partition_id().alias("task")
    )
    empty_spans = F.array().cast(spans_df.schema["repeats"].dataType)
    joined_df = salted_join(keyed_df, spans_df, ROW_KEY, ["task"], how="left").select(
        "row", F.coalesce("repeats", empty_spans).alias("repeats")
    )
    text, spans = F.col("row.text"), F.col("repeats")
    updated_row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.size(spans) > 0, _remove_spans(text, spans)).otherwise(text),
        )
        .withField(
            "n_words",
            F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast(
                "long"
            ),
        )
        .withField(
            "n_removed", F.aggregate(spans, F.lit(0).cast("long"), _add_span_length)
        )
        .withField("repeats", spans)
    )
    return joined_df.select(updated_row.alias("row")).select("row.*")


def _add_span_length(total: Column, span: Column) -> Column:
    return total + span["end"] - span["start"]


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(words)))
        gaps = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(gaps), "")

    # Bind the words to a lambda argument so the text is split once rather than once per gap.
    words = F.regexp_extract_all(text, F.lit(rf"{WORD_PATTERN}\s*"), 0)
    return F.transform(F.array(words), join_remaining_words)[0]


def _find_duplicate_spans(texts: DataFrame, config: Seeding) -> DataFrame:
    """Return the row key and duplicate spans (``repeats``) of each row that has duplicates."""
    with scratch_folder(texts.sparkSession, "repeats") as folder:
        seeds = materialize_and_clean_shuffles(
            _generate_seeds(texts.withColumn("start", F.lit(0)), config),
            f"{folder}/seeds",
        )
        candidates = materialize_and_clean_shuffles(
            _filter_duplicate_seeds(seeds, ["anchor"], f"{folder}/anchors"),
            f"{folder}/shared",
        )
        full_matches = _filter_duplicate_seeds(
            candidates, ["anchor", "stretch"], f"{folder}/stretches"
        )

        divergent_seeds = _with_context_text(
            _find_divergent_seeds(candidates, folder), texts
        )
        divergent_seeds = materialize_and_clean_shuffles(
            divergent_seeds, f"{folder}/words"
        )
        is_skewed = F.col("count") > config.stretches_per_task
        extended_matches = _extend_seeds(divergent_seeds.where(~is_skewed), config)
        windows = _generate_seeds(
            divergent_seeds.where(is_skewed),
            replace(config, anchor_words=config.min_words),
        )
        windows = materialize_and_clean_shuffles(windows, f"{folder}/windows")
        window_matches = _filter_duplicate_seeds(
            windows, ["anchor"], f"{folder}/window-counts"
        )

        matches = (
            full_matches.select(_SPAN_COLUMNS)
            .union(extended_matches)
            .union(window_matches.select(_SPAN_COLUMNS))
        )
        return materialize_and_clean_shuffles(_merge_spans(matches))


def _generate_seeds(texts: DataFrame, config: Seeding) -> DataFrame:
    """Generate seeds for texts that begin at word offset ``start`` in their documents."""

    def winnow_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            words = WordBatch.of(batch["text"])
            hasher = RollingHasher(words.hashes())
            anchor_starts, starts, ends = _winnow(words.codes, hasher, config)
            row_indices = (
                np.searchsorted(words.codes.offsets, anchor_starts, "right") - 1
            )
            doc_offsets = (words.codes.starts - batch["start"].to_numpy())[row_indices]
            yield with_columns(
                batch.select(ROW_KEY).take(row_indices),
                start=(starts - doc_offsets).astype(np.int32),
                end=(ends - doc_offsets).astype(np.int32),
                lead=(anchor_starts - starts).astype(np.int32),
                anchor=hasher.of(
                    anchor_starts, anchor_starts + config.anchor_words
                ).view(np.int64),
                stretch=hasher.of(starts, ends).view(np.int64),
            )

    schema = f"{_SPAN_SCHEMA}, lead int, anchor bigint, stretch bigint"
    return map_batches(texts.select(*ROW_KEY, "start", "text"), winnow_batches, schema)


def _winnow(
    texts: RaggedArray, hasher: RollingHasher, config: Seeding
) -> tuple[np.ndarray, ...]:
    """Return each anchor's position, context start and context end as batch-wide word offsets."""
    windows = RaggedArray.ranges(
        texts.starts, np.maximum(texts.lengths - config.min_words + 1, 0)
    )
    hashes = hasher.of(
        slice(None, -config.anchor_words), slice(config.anchor_words, None)
    )
    # Pack the position into the low bits so the sliding minimum also gives the leftmost argmin.
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, config.reach + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    anchor_starts = (minima[windows.values] & _POSITION_MASK).view(np.int64)
    first_windows = np.flatnonzero(np.diff(anchor_starts, prepend=-1))
    starts = windows.values[first_windows]
    n_windows = np.diff(first_windows, append=len(anchor_starts))
    return (
        anchor_starts[first_windows],
        starts,
        starts + n_windows + config.min_words - 1,
    )


def _filter_duplicate_seeds(seeds: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Keep only the seeds whose ``keys`` occur more than once."""
    counts = materialize_and_clean_shuffles(
        seeds.groupBy(*keys).count().where(F.col("count") > 1), path
    )
    return salted_join(
        seeds, counts.select(keys), keys, [*ROW_KEY, "start"], counts, "left_semi"
    )


def _find_divergent_seeds(seeds: DataFrame, folder: str) -> DataFrame:
    """For anchors with multiple contexts, return one seed per context and the context ``count``."""
    first_seed = F.min(F.struct(*_SPAN_COLUMNS, "lead")).alias("seed")
    variants = (
        seeds.groupBy("anchor", "stretch")
        .agg(first_seed)
        .select("anchor", "stretch", "seed.*")
    )
    variants = materialize_and_clean_shuffles(variants, f"{folder}/variants")
    counts = materialize_and_clean_shuffles(
        variants.groupBy("anchor").count().where(F.col("count") > 1), f"{folder}/forks"
    )
    return salted_join(variants, counts, ["anchor"], ["stretch"], counts)


def _with_context_text(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each seed's context ``text``. A document is shuffled once for all of its seeds."""

    def extract_contexts(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            words = WordBatch.of(batch["text"])
            seed_batch = pa.RecordBatch.from_struct_array(batch["seeds"].flatten())
            row_indices = batch["seeds"].value_parent_indices().to_numpy()
            starts = seed_batch["start"].to_numpy()
            ends = seed_batch["end"].to_numpy()
            positions = RaggedArray.ranges(
                words.codes.starts[row_indices] + starts, ends - starts
            )
            text = words.joined(
                RaggedArray(words.codes.values[positions.values], positions.offsets)
            )
            key_columns = {name: batch[name].take(row_indices) for name in ROW_KEY}
            yield with_columns(seed_batch, **key_columns, text=text)

    seed_list = F.collect_list(
        F.struct("anchor", "count", "start", "end", "lead")
    ).alias("seeds")
    joined_df = deduplicate_by_key(texts, ROW_KEY).join(
        seeds.groupBy(*ROW_KEY).agg(seed_list), ROW_KEY
    )
    schema = f"anchor bigint, count bigint, start int, end int, lead int, {ROW_KEY_SCHEMA}, text string"
    return map_batches(joined_df, extract_contexts, schema)


def _extend_seeds(seeds: DataFrame, config: Seeding) -> DataFrame:
    """Return spans of at least ``min_words`` that match between contexts of the same anchor."""

    def extend_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_key(rebatch_by_size(batches), "anchor"):
            anchor_offsets = batch["lead"].to_numpy()
            matches = _find_matching_windows(
                WordBatch.of(batch["text"]), anchor_offsets, config
            )
            edges = np.diff(matches.view(np.int8), prepend=0, append=0)
            (row_indices, run_starts), (_, run_ends) = np.nonzero(
                edges > 0
            ), np.nonzero(edges < 0)
            leftmost = (batch["start"].to_numpy() + anchor_offsets - config.reach)[
                row_indices
            ]
            yield with_columns(
                batch.select(ROW_KEY).take(row_indices),
                start=(leftmost + run_starts).astype(np.int32),
                end=(leftmost + run_ends - 1 + config.min_words).astype(np.int32),
            )

    projected_df = seeds.select("anchor", *ROW_KEY, "start", "lead", "text")
    partitioned_df = projected_df.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(partitioned_df, extend_batches, _SPAN_SCHEMA)


def _find_matching_windows(
    words: WordBatch, anchor_offsets: np.ndarray, config: Seeding
) -> np.ndarray:
    """For each context, flag which windows covering its anchor have a match, from left to right.

    Uses partition refinement: contexts that match so far share an equivalence class, and each
    additional word splits the classes. Two contexts match in a window if they still share a class
    at both of its ends.
    """
    contexts = words.codes
    sentinels = len(words.distinct) + np.arange(len(contexts))

    def extend(classes: np.ndarray, distance: int) -> np.ndarray:
        position = anchor_offsets + distance
        word = contexts.values.take(contexts.starts + position, mode="clip")
        return refine(
            classes,
            np.where((position >= 0) & (position < contexts.lengths), word, sentinels),
        )

    right_extensions = accumulate(
        range(config.min_words), extend, initial=np.zeros_like(sentinels)
    )
    right = list(right_extensions)[config.anchor_words :]
    left = list(accumulate(range(-1, -config.reach - 1, -1), extend, initial=right[0]))
    windows = map(refine, reversed(left), right)
    return np.stack([np.bincount(classes)[classes] > 1 for classes in windows], axis=1)


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy(*ROW_KEY, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("is_apart", F.col("start") > previous_max_end)
        .withColumn("chain", F.count_if("is_apart").over(window))
        .groupBy(*ROW_KEY, "chain")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("repeats"))
    )
