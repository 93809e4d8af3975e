"""Logs of every total a streaming scoreboard emits, using arrival-time or wall-clock triggers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.times import SECOND
from streamtally.plans.live.messages import EVENT_PARSER, MESSAGE_PARSER
from streamtally.sources.streams import Source
from streamtally.sources.tables import GAME_EVENTS, GAME_MESSAGES
from streamtally.streaming.firings import (
    REFRESH_DELAY,
    WindowTiming,
    build_running_firing_branch,
    build_window_firing_branch,
)
from streamtally.streaming.intake import Branch, start_branch
from streamtally.streaming.output import LiveOutput, replay
from streamtally.streaming.wall_clock import (
    RECHECK_INTERVAL,
    refreshed_totals,
    stop_when_caught_up,
)
from streamtally.streaming.windows import window_expiry

TEAM_FIRING_SCHEMA = (
    "team_name string, window_start timestamp, pane_index int, timing string, "
    "fired_at timestamp, total_score bigint"
)
USER_FIRING_SCHEMA = "user_name string, fired_at timestamp, total_score bigint"


def start_team_firings(
    events: Source, output: LiveOutput, timing: WindowTiming = WindowTiming()
) -> list[StreamingQuery]:
    """Append every EARLY, ON_TIME and LATE total per team and window to ``team_firings``."""
    table = output.append_table("team_firings", TEAM_FIRING_SCHEMA)
    branch = build_window_firing_branch(
        output, "team_firings", "team_name", timing, table.append
    )
    return start_branch(events, output, EVENT_PARSER, branch)


def start_user_firings(
    events: Source, output: LiveOutput, delay: timedelta = REFRESH_DELAY
) -> list[StreamingQuery]:
    """Append a user's all-time total to ``user_firings``, ``delay`` after new data arrives."""
    table = output.append_table("user_firings", USER_FIRING_SCHEMA)
    branch = build_running_firing_branch(
        output, "user_firings", "user_name", delay, table.append
    )
    return start_branch(events, output, EVENT_PARSER, branch)


def start_wall_clock_scores(
    messages: Source,
    output: LiveOutput,
    timing: WindowTiming = WindowTiming(),
    recheck: timedelta = RECHECK_INTERVAL,
) -> list[StreamingQuery]:
    """Append team totals to ``team_refreshes`` using wall-clock (processing-time) timers.

    A query with these timers never terminates on its own. If ``output`` is configured to process
    only the available data, this call blocks until the query catches up and then stops it.
    """
    is_catch_up_only = output.every is None

    def start_query(stream_df: DataFrame) -> StreamingQuery:
        totals_df = refreshed_totals(
            stream_df, "team", timing, SECOND if is_catch_up_only else recheck
        )
        query = output.append(totals_df, "team_refreshes")
        if is_catch_up_only:
            stop_when_caught_up(query)
        return query

    branch = Branch(
        "team_refreshes", start_query, window_expiry(timing.size, timing.lateness)
    )
    return start_branch(messages, output, MESSAGE_PARSER, branch)


def live_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every early, on-time and late hourly team total, triggered by arrival time."""
    return replay(spark, GAME_EVENTS, data_dir, start_team_firings).read("team_firings")


def live_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every all-time user total, emitted ten minutes (in arrival time) after new data."""
    return replay(spark, GAME_EVENTS, data_dir, start_user_firings).read("user_firings")


def wall_clock_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's hourly team totals emitted by five- and ten-minute wall-clock timers.

    A replay runs faster than the timers, so most windows emit only the ON_TIME and last LATE total.
    """
    return replay(spark, GAME_MESSAGES, data_dir, start_wall_clock_scores).read(
        "team_refreshes"
    )
