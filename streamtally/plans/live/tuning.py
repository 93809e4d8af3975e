"""Event lateness reports for tuning the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.numbers import sum_or_zero
from streamtally.functions.sketches import approx_percentile_map
from streamtally.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed,
    shift,
)
from streamtally.operators.totals import with_window_start
from streamtally.plans.events import game_events
from streamtally.sources.tables import GAME_EVENTS
from streamtally.streaming.windows import is_within_lateness

# Allowed lateness values to compare, in minutes.
LATENESS_CHOICES = (0, 5, 10, 30, 60, 120, 360, 1440)
# Maximum skew between event time and arrival time before a device clock is considered faulty.
CLOCK_AHEAD_THRESHOLD = MINUTE
CLOCK_RESET_THRESHOLD = 30 * DAY


def lateness_tradeoff(
    spark: SparkSession,
    data_dir: str,
    lateness_minutes: Sequence[int] = LATENESS_CHOICES,
) -> DataFrame:
    """Report dropped events, dropped score and affected hourly team totals per allowed lateness.

    Higher values drop less data but keep more windows open. All values are evaluated in one pass.
    """
    drop_conditions = {
        m: ~is_within_lateness("received_at", HOUR, m * MINUTE)
        for m in lateness_minutes
    }
    score = F.col("score")
    hourly_stats_df = (
        with_window_start(game_events(spark, data_dir))
        .groupBy("window_start", "team_name")
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(is_dropped).alias(f"events_{m}")
                for m, is_dropped in drop_conditions.items()
            ),
            *(
                F.sum(F.when(is_dropped, score)).alias(f"score_{m}")
                for m, is_dropped in drop_conditions.items()
            ),
        )
    )
    summary_structs = (
        F.struct(
            F.lit(minutes).alias("lateness_minutes"),
            (sum_or_zero("events") - sum_or_zero(f"events_{minutes}")).alias(
                "kept_events"
            ),
            sum_or_zero(f"events_{minutes}").alias("dropped_events"),
            sum_or_zero(f"score_{minutes}").alias("dropped_score"),
            F.count(f"score_{minutes}").alias("affected_results"),
        )
        for minutes in drop_conditions
    )
    return hourly_stats_df.agg(F.array(*summary_structs).alias("rows")).select(
        F.inline("rows")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the event-to-arrival delay, per arrival hour.

    Use these to monitor stream health and choose an allowed lateness.
    """
    events_df = GAME_EVENTS.read(spark, data_dir).where(F.col("event_time").isNotNull())
    delay_percentiles = approx_percentile_map(
        elapsed("event_time", "received_at", MILLISECOND)
    )
    return (
        with_window_start(events_df, HOUR, "received_at")
        .groupBy("window_start")
        .agg(F.count("*").alias("event_count"), delay_percentiles.alias("delays"))
        .select("*", F.explode("delays").alias("percent", "approx_delay_ms"))
        .select("window_start", "percent", "event_count", "approx_delay_ms")
    )


def device_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with event times over a minute after arrival, or over 30 days before it.

    A clock that runs ahead keeps windows open, and one that was reset causes the user's scores to be
    dropped as late data. Tuning the allowed lateness fixes neither.
    """
    event_time = F.col("event_time")
    received_at = F.col("received_at")
    is_ahead = event_time > shift(received_at, CLOCK_AHEAD_THRESHOLD)
    return (
        game_events(spark, data_dir)
        .groupBy("user_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_ahead).alias("events_ahead"),
            F.max(F.when(is_ahead, elapsed(received_at, event_time, SECOND))).alias(
                "most_seconds_ahead"
            ),
            F.count_if(event_time < shift(received_at, -CLOCK_RESET_THRESHOLD)).alias(
                "events_after_reset"
            ),
        )
        .where(F.col("events_ahead") + F.col("events_after_reset") > 0)
    )
