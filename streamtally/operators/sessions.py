"""Batch sessionization by inactivity gap.

A session runs from its first event until one gap after its last. The end is exclusive, so events
exactly one gap apart are in different sessions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.times import (
    MINUTE,
    elapsed,
    to_micros,
    shift,
    window_start_for_end,
    window_start,
)
from streamtally.operators.totals import Measures, aggregate_by_key

# Defaults: the inactivity gap that ends a session, and the window for averaging session lengths.
SESSION_GAP = timedelta(minutes=5)
SESSION_REPORT_WINDOW = timedelta(minutes=30)

SESSION_MEASURES: Measures = {
    "session_start": F.min,
    "session_end": F.max,
    "event_count": F.sum,
}


def sessions(
    events: DataFrame,
    keys: Sequence[str],
    gap: timedelta = SESSION_GAP,
    measures: Measures | None = None,
) -> DataFrame:
    """Return one row per key and session: bounds, ``event_count`` and aggregated ``measures``."""
    return merge_sessions(
        build_partial_sessions(events, keys, gap, measures), keys, measures
    )


def build_partial_sessions(
    events: DataFrame,
    keys: Sequence[str],
    gap: timedelta = SESSION_GAP,
    measures: Measures | None = None,
) -> DataFrame:
    """Pre-aggregate events into one partial session per key and gap-sized ``event_time`` bucket.

    Events in the same bucket always share a session. Aggregation starts before the shuffle and
    produces at most one row per key and bucket, regardless of event volume.
    """
    event_sessions = events.withColumns(
        {
            "_stretch": window_start("event_time", gap),
            "session_start": F.col("event_time"),
            "session_end": shift("event_time", gap),
            "event_count": F.lit(1),
        }
    )
    return aggregate_by_key(
        event_sessions, [*keys, "_stretch"], {**SESSION_MEASURES, **(measures or {})}
    ).drop("_stretch")


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], measures: Measures | None = None
) -> DataFrame:
    """Merge the overlapping sessions of each key."""
    numbered = assign_session_numbers(partial_sessions, keys)
    merged = aggregate_by_key(
        numbered, [*keys, "session_no"], {**SESSION_MEASURES, **(measures or {})}
    )
    return merged.drop("session_no")


def assign_session_numbers(
    partial_sessions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``session_no``, shared by a key's partial sessions that overlap transitively."""
    window_spec = Window.partitionBy(*keys).orderBy("session_start")
    max_preceding_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("session_start") >= max_preceding_end, F.lit(True)
    )
    return (
        partial_sessions.withColumn("_opens", is_new_session)
        .withColumn("session_no", F.count_if("_opens").over(window_spec))
        .drop("_opens")
    )


def session_length(unit: timedelta = MINUTE) -> Column:
    """Return a session's length in whole units, including the trailing gap."""
    return elapsed("session_start", "session_end", unit)


def overlapping_window_starts(size: timedelta) -> Column:
    """Return the start times of the tumbling windows that overlap a session."""
    first = window_start("session_start", size)
    last = window_start_for_end("session_end", size)
    starts = F.sequence(
        F.unix_micros(first), F.unix_micros(last), F.lit(to_micros(size))
    )
    return F.transform(starts, F.timestamp_micros)


def compute_mean_session_lengths(
    closed_sessions: DataFrame, size: timedelta = SESSION_REPORT_WINDOW
) -> DataFrame:
    """Count the sessions that end in each window, and average their lengths in whole minutes."""
    return closed_sessions.groupBy(
        window_start_for_end("session_end", size).alias("window_start")
    ).agg(
        F.count("*").alias("session_count"),
        F.avg(session_length()).alias("mean_duration"),
    )
