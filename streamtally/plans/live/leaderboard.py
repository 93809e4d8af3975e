"""Streaming leaderboard: windowed team totals with late-data updates, and all-time user totals.

Both tables are append-only logs of cumulative totals. Readers must select the latest row per key;
summing rows would double-count scores.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.times import format_time
from streamtally.plans.live.messages import MESSAGE_PARSER
from streamtally.sources.streams import Source
from streamtally.sources.tables import GAME_MESSAGES
from streamtally.streaming.firings import (
    REFRESH_DELAY,
    WindowTiming,
    build_running_firing_branch,
    build_window_firing_branch,
)
from streamtally.streaming.intake import Branch, start_branches
from streamtally.streaming.output import LiveOutput, replay

LEADERBOARD = "leaderboard"
# ``processing_time`` is when a row was computed; ``fired_at`` is its trigger time on the topic's clock.
TEAM_SCHEMA = (
    "team string, total_score bigint, window_start string, processing_time string, timing string, "
    "window_start_utc timestamp, pane_index int, fired_at timestamp"
)
USER_SCHEMA = (
    "user string, total_score bigint, processing_time string, fired_at timestamp"
)


def start_leaderboard(
    messages: Source,
    output: LiveOutput,
    prefix: str = LEADERBOARD,
    timing: WindowTiming = WindowTiming(),
    delay: timedelta = REFRESH_DELAY,
) -> list[StreamingQuery]:
    """Start the streaming queries that write ``<prefix>_team`` and ``<prefix>_user``.

    Team totals per window are emitted early, on time, and again after late events until the window
    expires. User totals cover all time and have no lateness limit. Malformed messages go to
    ``<prefix>_rejects``, and events past the allowed lateness go to ``<prefix>_too_late``.
    """
    branches = [
        build_team_branch(output, prefix, timing),
        build_user_branch(output, prefix, delay),
    ]
    return start_branches(messages, output, prefix, MESSAGE_PARSER, branches)


def build_team_branch(
    output: LiveOutput, prefix: str, timing: WindowTiming = WindowTiming()
) -> Branch:
    """Build a branch that appends EARLY, ON_TIME and LATE team window totals to ``<prefix>_team``."""
    table = output.append_table(f"{prefix}_team", TEAM_SCHEMA)

    def write_batch(firings_df: DataFrame, batch_id: int) -> None:
        table.append(with_processing_time(with_local_window(firings_df)), batch_id)

    return build_window_firing_branch(
        output, f"{prefix}_team", "team", timing, write_batch
    )


def build_user_branch(
    output: LiveOutput, prefix: str, delay: timedelta = REFRESH_DELAY
) -> Branch:
    """Build a branch that appends a user's all-time total to ``<prefix>_user``, ``delay`` after new data."""
    table = output.append_table(f"{prefix}_user", USER_SCHEMA)

    def write_batch(firings_df: DataFrame, batch_id: int) -> None:
        table.append(with_processing_time(firings_df), batch_id)

    return build_running_firing_branch(
        output, f"{prefix}_user", "user", delay, write_batch
    )


def with_processing_time(df: DataFrame) -> DataFrame:
    return df.withColumn("processing_time", format_time(F.current_timestamp()))


def with_local_window(df: DataFrame) -> DataFrame:
    """Format ``window_start`` in the game's time zone, keeping the timestamp as ``window_start_utc``.

    The timestamp disambiguates the local hour that repeats when daylight saving time ends.
    """
    return df.withColumn("window_start_utc", F.col("window_start")).withColumn(
        "window_start", format_time("window_start")
    )


def latest_user_totals(output: LiveOutput, table_name: str) -> DataFrame:
    """Return the latest total for each user in ``table_name``."""
    latest_total = F.max_by("total_score", "fired_at").alias("total_score")
    return output.read(table_name).groupBy("user").agg(latest_total)


def read_leaderboard(output: LiveOutput, prefix: str = LEADERBOARD) -> DataFrame:
    """Return the latest row for each team and window, and for each user."""
    teams_df = (
        output.read(f"{prefix}_team")
        .groupBy(
            F.col("team").alias("name"), F.col("window_start_utc").alias("window_start")
        )
        .agg(
            *(
                F.max_by(name, "pane_index").alias(name)
                for name in ("total_score", "timing")
            )
        )
    )
    users_df = latest_user_totals(output, f"{prefix}_user").withColumnRenamed(
        "user", "name"
    )
    return teams_df.select(F.lit("team").alias("board"), "*").unionByName(
        users_df.withColumn("board", F.lit("user")), allowMissingColumns=True
    )


def leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the game topic and return the final hourly team totals and all-time user totals."""
    return read_leaderboard(replay(spark, GAME_MESSAGES, data_dir, start_leaderboard))
