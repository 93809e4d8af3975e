"""Aggregate by key and join group totals back to their rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.times import HOUR, window_start
from streamtally.session import get_shuffle_partitions
from streamtally.workspace import materialize

MAX_BROADCAST_ROWS = 100_000
_MAX_SALTS = 2048
# The grouping key of a tumbling window, as added by ``with_window_start``.
WINDOW_KEYS = ["window_start"]

# Maps a column to an aggregate that can also merge its partial results: F.sum, F.min or F.max.
Measures = Mapping[str, Callable[[str], Column]]


def aggregate_by_key(
    df: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Aggregate to one row per key, preserving each measure's column name."""
    return df.groupBy(*keys).agg(*_merged(measures))


def with_window_start(
    df: DataFrame, size: timedelta = HOUR, time_col: str = "event_time"
) -> DataFrame:
    """Add ``window_start``, the start of each row's tumbling window."""
    return df.withColumn("window_start", window_start(time_col, size))


def sum_scores(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the 64-bit ``total_score`` per key, in batch or on a stream."""
    return events.groupBy(*keys).agg(F.sum("score").alias("total_score"))


def count_and_sum_scores(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``event_count`` and ``total_score`` per key, in batch or on a stream."""
    return events.groupBy(*keys).agg(
        F.count("*").alias("event_count"), F.sum("score").alias("total_score")
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    measures: Measures,
    transform_totals: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replace each measure column with its aggregate over the row's group.

    Equivalent to an aggregate over ``Window.partitionBy(keys)``, without shuffling a whole group
    to one task. Rows are salted by ``salt_cols``, the columns that identify a row within its
    group, and the group's totals are joined to every salt that occurs in it. ``transform_totals``
    can add columns to the totals before the join. Keys must not be null.
    """
    num_salts = min(
        1 << (2 * get_shuffle_partitions(df.sparkSession)).bit_length(), _MAX_SALTS
    )
    # Use a bitmask because modulo is nullable. Spark would add a null filter to one side of the
    # join, and then compute the input twice instead of reusing its shuffle for both sides.
    salted = df.withColumn("_salt", F.xxhash64(*salt_cols).bitwiseAND(num_salts - 1))
    totals = (
        aggregate_by_key(salted, [*keys, "_salt"], measures)
        .groupBy(*keys)
        .agg(*_merged(measures), F.collect_list("_salt").alias("_salts"))
    )
    if transform_totals:
        totals = transform_totals(totals)
    salted_totals = totals.withColumn("_salt", F.explode("_salts")).drop("_salts")
    return salted.drop(*measures).join(salted_totals, [*keys, "_salt"]).drop("_salt")


def broadcast_if_small(df: DataFrame, counting: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame with at most ``MAX_BROADCAST_ROWS`` rows.

    If ``df`` packs several source rows into one, pass the source as ``counting`` to count that
    instead. Larger inputs are materialized, since adaptive query execution splits the skewed
    partitions of a shuffle join only when both sides come directly from their shuffle.
    """
    row_count = (df if counting is None else counting).count()
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else materialize(df)


def _merged(measures: Measures) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]
