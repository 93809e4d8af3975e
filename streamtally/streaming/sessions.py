"""Gap-based streaming sessionization, with the same session boundaries as the batch version."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.times import MICROSECOND, shift
from streamtally.operators.sessions import session_length
from streamtally.operators.totals import count_and_sum_scores
from streamtally.streaming.windows import NO_LATENESS, with_deadline


def closed_sessions(
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    lateness: timedelta = NO_LATENESS,
) -> DataFrame:
    """Emit each session's bounds, ``event_count`` and ``total_score`` once it is final.

    Rows may arrive up to ``lateness`` after their ``time_col``. Spark's ``session_window`` stays in
    the result for chained window aggregations; it ends ``lateness`` after the session does.
    """
    if gap <= MICROSECOND:
        raise ValueError(f"the session gap is too short: {gap}")
    # Spark would merge events exactly one gap apart, so move a microsecond from gap to offset.
    offset = lateness + MICROSECOND
    shifted_df = with_deadline(stream, "_held_time", shift(time_col, offset))
    window = F.session_window("_held_time", _interval(gap - MICROSECOND))
    return count_and_sum_scores(shifted_df, *keys, window).withColumns(
        {
            "session_start": shift("session_window.start", -offset),
            "session_end": shift("session_window.end", -lateness),
        }
    )


def closed_mean_lengths(
    stream: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    window_size: timedelta,
    lateness: timedelta,
) -> DataFrame:
    """Emit the ``mean_duration`` of sessions ending in each window, once the window is final."""
    sessions_df = closed_sessions(stream, keys, "event_time", gap, lateness)
    window = F.window(
        "session_window",
        _interval(window_size),
        startTime=_interval(lateness % window_size),
    )
    means_df = sessions_df.groupBy(window).agg(
        F.avg(session_length()).alias("mean_duration")
    )
    return means_df.select(
        shift("window.start", -lateness).alias("window_start"), "mean_duration"
    )


def _interval(duration: timedelta) -> str:
    return f"{duration // MICROSECOND} microseconds"
