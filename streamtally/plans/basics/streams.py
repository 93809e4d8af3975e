"""Streaming job steps: reading a stream and emitting totals with different triggers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.text import decode_utf8
from streamtally.functions.times import HOUR, MINUTE
from streamtally.operators.events import parse_time_attribute
from streamtally.operators.totals import count_and_sum_scores
from streamtally.plans.broker.topic_tables import SCORES_TOPIC
from streamtally.plans.live.firing_logs import start_team_firings
from streamtally.plans.live.leaderboard import (
    LEADERBOARD,
    build_team_branch,
    build_user_branch,
)
from streamtally.plans.live.messages import EVENT_PARSER, MESSAGE_PARSER
from streamtally.sources.kafka import decode_topic
from streamtally.sources.streams import Source
from streamtally.sources.tables import (
    GAME_EVENTS,
    GAME_MESSAGES,
    KAFKA_RECORDS,
    TEXT_MESSAGES,
    InputTable,
)
from streamtally.streaming.firings import WindowTiming
from streamtally.streaming.intake import build_append_branch, start_branch
from streamtally.streaming.output import LiveOutput, replay
from streamtally.streaming.windows import (
    window_expiry,
    watermark_deadline,
    assign_open_windows,
)


def kafka_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scores topic as string keys and values, without broker metadata."""

    def decode(records: DataFrame) -> DataFrame:
        return decode_topic(records, SCORES_TOPIC).select("record_key", "record_value")

    return _replay_to_table(spark, KAFKA_RECORDS, data_dir, decode)


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and decode the text messages, using publish time as event time."""

    def decode(messages: DataFrame) -> DataFrame:
        time = F.col("publish_time")
        text = decode_utf8("payload")
        return messages.select(
            "message_id", time.alias("event_time"), text.alias("text")
        )

    return _replay_to_table(spark, TEXT_MESSAGES, data_dir, decode)


def message_attribute_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the game messages with event time parsed from their attribute, or null if invalid."""

    def add_event_time(messages: DataFrame) -> DataFrame:
        return messages.select(
            "message_id", "publish_time", parse_time_attribute().alias("event_time")
        )

    return _replay_to_table(spark, GAME_MESSAGES, data_dir, add_event_time)


def on_time_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit hourly team totals once, at the end of each window, dropping late events."""

    def aggregate_scores(events: DataFrame) -> DataFrame:
        windowed = assign_open_windows(events, HOUR)
        return count_and_sum_scores(
            windowed, "closes_at", "window_start", "team_name"
        ).drop("closes_at")

    def start_job(events: Source, output: LiveOutput) -> list[StreamingQuery]:
        branch = build_append_branch(
            output, "totals", aggregate_scores, watermark_deadline(window_expiry(HOUR))
        )
        return start_branch(events, output, EVENT_PARSER, branch)

    return replay(spark, GAME_EVENTS, data_dir, start_job).read("totals")


def triggered_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit early, on-time and late team totals per 20-minute window, allowing 1h of lateness."""
    timing = WindowTiming(size=20 * MINUTE, lateness=HOUR)
    output = replay(
        spark,
        GAME_EVENTS,
        data_dir,
        lambda events, sink: start_team_firings(events, sink, timing),
    )
    return output.read("team_firings")


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all running user totals for the game topic, emitted ten minutes after new data."""

    def start_job(messages: Source, output: LiveOutput) -> list[StreamingQuery]:
        return start_branch(
            messages, output, MESSAGE_PARSER, build_user_branch(output, LEADERBOARD)
        )

    firings = replay(spark, GAME_MESSAGES, data_dir, start_job).read(
        f"{LEADERBOARD}_user"
    )
    return firings.select("user", "fired_at", "total_score")


def windowed_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the game topic and return all rows appended to the leaderboard's team table."""

    def start_job(messages: Source, output: LiveOutput) -> list[StreamingQuery]:
        return start_branch(
            messages, output, MESSAGE_PARSER, build_team_branch(output, LEADERBOARD)
        )

    return replay(spark, GAME_MESSAGES, data_dir, start_job).read(f"{LEADERBOARD}_team")


def _replay_to_table(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def start_job(source: Source, output: LiveOutput) -> list[StreamingQuery]:
        return [output.append(transform(source.stream), "rows")]

    return replay(spark, table, data_dir, start_job).read("rows")
