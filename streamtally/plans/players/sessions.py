"""User sessionization, and reports on session counts and durations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.sketches import approx_percentile_map
from streamtally.functions.times import HOUR, MINUTE, SECOND, elapsed, shift, utc_day
from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.operators.sessions import (
    session_length,
    sessions,
    overlapping_window_starts,
)
from streamtally.operators.totals import WINDOW_KEYS, aggregate_by_key
from streamtally.plans.events import game_events
from streamtally.workspace import materialize

# Session gaps to compare, in minutes.
GAP_CHOICES = (1, 5, 15, 30, 60)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions across all teams, with bounds, duration, event count and score.

    A session continues while events are less than five minutes apart and ends five minutes after
    its last event, so a single-event session lasts five minutes.
    """
    events = game_events(spark, data_dir).withColumnRenamed("score", "total_score")
    return sessions(events, ["user_name"], measures={"total_score": F.sum}).select(
        "user_name",
        "session_start",
        "session_end",
        session_length().alias("duration_minutes"),
        "event_count",
        "total_score",
    )


def session_gap_sweep(
    spark: SparkSession, data_dir: str, gap_choices: Sequence[int] = GAP_CHOICES
) -> DataFrame:
    """Compare session counts and durations across candidate gaps, to help tune the session gap.

    Events are sessionized once, with the smallest gap. A larger gap can only merge these base
    sessions: a base session starts a merged session if the idle time before it reaches the gap,
    and ends one if the idle time after it does.
    """
    min_gap = min(gap_choices)
    user_window = Window.partitionBy("user_name").orderBy("session_start")
    start = F.col("session_start")
    end = F.col("session_end")
    base_sessions = sessions(
        game_events(spark, data_dir), ["user_name"], min_gap * MINUTE
    ).withColumns(
        {
            "end_before": F.lag(end).over(user_window),
            "next_start": F.lead(start).over(user_window),
        }
    )
    session_cols, summaries = {}, []
    for gap_minutes in gap_choices:
        extra_gap = (gap_minutes - min_gap) * MINUTE
        is_start = F.isnull("end_before") | (start >= shift("end_before", extra_gap))
        is_end = F.isnull("next_start") | (F.col("next_start") >= shift(end, extra_gap))
        merged_start = F.max(F.when(is_start, start)).over(user_window)
        length_col = f"length_{gap_minutes}"
        is_single_col = f"is_single_{gap_minutes}"
        session_cols[length_col] = F.when(
            is_end, elapsed(merged_start, shift(end, extra_gap), MINUTE)
        )
        session_cols[is_single_col] = is_start & is_end & (F.col("event_count") == 1)
        summaries.append(
            F.struct(
                F.lit(gap_minutes).alias("gap_minutes"),
                F.count(length_col).alias("session_count"),
                F.count_if(is_single_col).alias("single_event_sessions"),
                F.avg(length_col).alias("mean_minutes"),
                F.max(length_col).alias("max_minutes"),
            )
        )
    summary_df = base_sessions.withColumns(session_cols).agg(
        F.array(*summaries).alias("rows")
    )
    return summary_df.select(F.inline("rows"))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of session duration in seconds, per UTC start day.

    Durations are right-skewed (mostly short, with a few very long), so the mean is misleading.
    """
    return (
        sessions(game_events(spark, data_dir), ["user_name"])
        .groupBy(utc_day("session_start").alias("play_day"))
        .agg(
            F.count("*").alias("session_count"),
            approx_percentile_map(session_length(SECOND)).alias("all"),
        )
        .select("*", F.explode("all").alias("percent", "approx_seconds"))
        .select("play_day", "percent", "session_count", "approx_seconds")
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of active sessions and the peak concurrency per hour.

    Sessions are split at hour boundaries. Each interval emits +1 at its start and -1 at its end,
    and peak concurrency is the maximum of the running sum.
    """

    def make_endpoint(timestamp: Column, delta: int) -> Column:
        opened = F.lit(max(delta, 0)).alias("opened")
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("change"), opened)

    endpoints = F.array(
        make_endpoint(F.greatest("session_start", "window_start"), 1),
        make_endpoint(F.least("session_end", shift("window_start", HOUR)), -1),
    )
    endpoint_rows = (
        sessions(game_events(spark, data_dir), ["user_name"])
        .withColumn("window_start", F.explode(overlapping_window_starts(HOUR)))
        .select(*WINDOW_KEYS, F.inline(endpoints))
    )
    deltas = materialize(
        aggregate_by_key(
            endpoint_rows, [*WINDOW_KEYS, "at"], {"change": F.sum, "opened": F.sum}
        )
    )
    running_totals = with_preceding_aggregates(
        deltas,
        WINDOW_KEYS,
        [F.unix_micros("at")],
        sums={"open_before": F.col("change")},
    )
    return running_totals.groupBy(*WINDOW_KEYS).agg(
        F.sum("opened").alias("open_sessions"),
        F.max(F.col("open_before") + F.col("change")).alias("peak_sessions"),
    )
