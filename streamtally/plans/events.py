"""Base views of game events shared by most reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators.events import (
    EVENT_FIELDS,
    accepted,
    filter_complete_events,
    parse_lines,
)
from streamtally.operators.totals import WINDOW_KEYS, with_window_start, sum_scores
from streamtally.sources.tables import GAME_EVENTS, GAME_LOG_LINES


def game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table, dropping rows that contain nulls."""
    return filter_complete_events(GAME_EVENTS.read(spark, data_dir))


def read_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived log lines and return the valid events."""
    return accepted(parse_lines(GAME_LOG_LINES.read(spark, data_dir))).select(
        *EVENT_FIELDS
    )


def hourly_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``total_score`` per hour and user, across all teams."""
    return sum_scores(
        with_window_start(game_events(spark, data_dir)), *WINDOW_KEYS, "user_name"
    )


def hourly_user_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``total_score`` per hour, user and team."""
    return sum_scores(
        with_window_start(game_events(spark, data_dir)),
        *WINDOW_KEYS,
        "user_name",
        "team_name",
    )
