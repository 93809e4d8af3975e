"""Streaming aggregations that emit each result once, when its window or session closes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.sketches import distinct_sketch
from streamtally.functions.times import HOUR, shift, sliding_window_starts, window_start
from streamtally.operators.totals import count_and_sum_scores
from streamtally.plans.live.messages import EVENT_PARSER, MESSAGE_PARSER
from streamtally.sources.streams import Source
from streamtally.sources.tables import GAME_EVENTS, GAME_MESSAGES
from streamtally.streaming.clock import ARRIVED_AT
from streamtally.streaming.intake import Branch, build_append_branch, start_branch
from streamtally.streaming.output import LiveOutput, replay
from streamtally.streaming.sessions import closed_sessions
from streamtally.streaming.windows import (
    ALLOWED_LATENESS,
    window_expiry,
    watermark_deadline,
    assign_open_windows,
    is_within_lateness,
    with_watermark,
    with_deadline,
)

SLIDE = timedelta(minutes=10)
IDLE_AFTER = timedelta(minutes=20)


def start_deduplicated_scores(
    messages: Source,
    output: LiveOutput,
    size: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Append each expired window's team totals to ``deduplicated_scores``, deduplicating by ID.

    A message ID stays in state until its window expires, after which a duplicate can no longer
    count. Deduplication uses an aggregation because, unlike streaming ``dropDuplicates``, it merges
    duplicates before the shuffle.
    """
    table = output.append_table(
        "deduplicated_scores",
        "window_start timestamp, team string, message_count bigint, total_score bigint",
    )

    def write_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = count_and_sum_scores(batch_df, "window_start", "team")
        table.append(
            totals_df.withColumnRenamed("event_count", "message_count"), batch_id
        )

    def start_query(stream_df: DataFrame) -> StreamingQuery:
        deduplicated_df = (
            assign_open_windows(stream_df, size, lateness)
            .groupBy("closes_at", "window_start", "team", "message_id")
            .agg(F.max("score").alias("score"))
        )
        return output.each_batch(deduplicated_df, "deduplicated_scores", write_totals)

    branch = Branch("deduplicated_scores", start_query, window_expiry(size, lateness))
    return start_branch(messages, output, MESSAGE_PARSER, branch)


def start_sliding_scores(
    events: Source, output: LiveOutput, size: timedelta = HOUR, slide: timedelta = SLIDE
) -> list[StreamingQuery]:
    """Append each sliding window's team totals to ``sliding_scores`` when the window ends.

    An event counts in each of its windows that is still open, and is dead-lettered if none is.
    """

    def aggregate_scores(stream_df: DataFrame) -> DataFrame:
        window_starts = F.explode(sliding_window_starts("event_time", size, slide))
        windowed_df = with_watermark(stream_df).withColumn(
            "window_start", window_starts
        )
        open_windows_df = windowed_df.where(is_within_lateness(ARRIVED_AT, size))
        with_deadline_df = with_deadline(
            open_windows_df, "closes_at", shift("window_start", size)
        )
        return count_and_sum_scores(
            with_deadline_df, "closes_at", "window_start", "team_name"
        ).drop("closes_at")

    deadline = watermark_deadline(shift(window_start("event_time", slide), size))
    branch = build_append_branch(output, "sliding_scores", aggregate_scores, deadline)
    return start_branch(events, output, EVENT_PARSER, branch)


def start_idle_alerts(
    events: Source, output: LiveOutput, idle_after: timedelta = IDLE_AFTER
) -> list[StreamingQuery]:
    """Append a summary of a team's last session to ``idle_alerts`` when the team becomes idle.

    Events from any team advance the watermark, so an alert does not wait for the team's next event.
    """

    def build_alerts(stream_df: DataFrame) -> DataFrame:
        return closed_sessions(
            with_watermark(stream_df), ["team_name"], ARRIVED_AT, idle_after
        ).select(
            "team_name",
            F.col("session_end").alias("alert_at"),
            F.col("session_start").alias("active_since"),
            "event_count",
            "total_score",
        )

    deadline = watermark_deadline(shift(ARRIVED_AT, idle_after))
    return start_branch(
        events,
        output,
        EVENT_PARSER,
        build_append_branch(output, "idle_alerts", build_alerts, deadline),
    )


def start_active_users(
    events: Source,
    output: LiveOutput,
    size: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Append expired windows' approximate user counts to ``active_users`` (one HLL sketch each)."""

    def estimate_active_users(stream_df: DataFrame) -> DataFrame:
        return (
            assign_open_windows(stream_df, size, lateness)
            .groupBy("closes_at", "window_start")
            .agg(
                F.count("*").alias("event_count"),
                F.hll_sketch_estimate(distinct_sketch("user_name")).alias(
                    "approx_users"
                ),
            )
            .drop("closes_at")
        )

    branch = build_append_branch(
        output,
        "active_users",
        estimate_active_users,
        watermark_deadline(window_expiry(size, lateness)),
    )
    return start_branch(events, output, EVENT_PARSER, branch)


def deduplicated_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's hourly team totals, deduplicating redelivered messages."""
    output = replay(spark, GAME_MESSAGES, data_dir, start_deduplicated_scores)
    return output.read("deduplicated_scores")


def sliding_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team totals over a one-hour window that slides every ten minutes."""
    return replay(spark, GAME_EVENTS, data_dir, start_sliding_scores).read(
        "sliding_scores"
    )


def team_idle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a team went twenty minutes without an event."""
    return replay(spark, GAME_EVENTS, data_dir, start_idle_alerts).read("idle_alerts")


def approx_live_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts and approximate distinct user counts for the event stream."""
    return replay(spark, GAME_EVENTS, data_dir, start_active_users).read("active_users")
