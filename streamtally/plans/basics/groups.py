"""Aggregations and joins: counts, sums, means and the two stages of bot filtering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, is_full_match
from streamtally.functions.times import HOUR, window_start_for_end
from streamtally.operators.events import parse_lines, rejected
from streamtally.operators.outliers import (
    find_outliers,
    with_population_stats,
    drop_flagged_users,
)
from streamtally.operators.sessions import SESSION_REPORT_WINDOW, sessions
from streamtally.operators.totals import (
    WINDOW_KEYS,
    broadcast_if_small,
    with_window_start,
    sum_scores,
)
from streamtally.operators.words import count_words
from streamtally.plans.events import game_events, hourly_user_totals
from streamtally.plans.text.word_counts import FILTER_PATTERN
from streamtally.sources.tables import GAME_LOG_LINES, TEXT_LINES, TEXT_MESSAGES
from streamtally.workspace import materialize


def count_per_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per hour in the text messages."""
    messages = with_window_start(
        TEXT_MESSAGES.read(spark, data_dir), HOUR, "publish_time"
    )
    return count_words(messages, decode_utf8("payload"), *WINDOW_KEYS)


def sum_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's all-time score."""
    return sum_scores(game_events(spark, data_dir), "team_name")


def mean_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean event score for each non-empty hourly window."""
    by_hour = with_window_start(game_events(spark, data_dir)).groupBy(*WINDOW_KEYS)
    return by_hour.agg(F.avg("score").alias("mean_score"))


def distinct_key_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each user and hour in which they played."""
    return (
        with_window_start(game_events(spark, data_dir))
        .select("user_name", *WINDOW_KEYS)
        .distinct()
    )


def rewindow_by_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to the 30-minute window that contains its last instant."""
    window = window_start_for_end("session_end", SESSION_REPORT_WINDOW).alias(
        "window_start"
    )
    user_sessions = sessions(game_events(spark, data_dir), ["user_name"])
    return user_sessions.select("user_name", "session_start", "session_end", window)


def join_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's hourly total to the mean user total for that hour."""
    totals = with_population_stats(
        hourly_user_totals(spark, data_dir), WINDOW_KEYS, "user_name"
    )
    return totals.select(*WINDOW_KEYS, "user_name", "total_score", "mean_user_total")


def anti_join_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events of users who are not flagged in the event's hour."""
    outliers = find_outliers(
        hourly_user_totals(spark, data_dir), WINDOW_KEYS, "user_name"
    )
    flagged = broadcast_if_small(
        materialize(outliers.select(*WINDOW_KEYS, "user_name"))
    )
    events = drop_flagged_users(
        with_window_start(game_events(spark, data_dir)),
        flagged,
        WINDOW_KEYS,
        "user_name",
    )
    return events.select("event_id", *WINDOW_KEYS, "user_name", "team_name", "score")


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job counters: matched and unmatched words, parse errors and flagged users."""
    is_match = is_full_match("word", FILTER_PATTERN)
    word_counts = count_words(TEXT_LINES.read(spark, data_dir), "line_text")
    malformed = rejected(parse_lines(GAME_LOG_LINES.read(spark, data_dir)))
    outliers = find_outliers(
        hourly_user_totals(spark, data_dir), WINDOW_KEYS, "user_name"
    )
    counters = [
        word_counts.agg(
            F.count_if(is_match).alias("matched_words"),
            F.count_if(~is_match).alias("unmatched_words"),
        ),
        malformed.agg(F.count("*").alias("parse_errors")),
        outliers.agg(F.count("*").alias("flagged_users")),
    ]
    unpivoted = (df.unpivot([], df.columns, "counter", "value") for df in counters)
    return reduce(DataFrame.unionByName, unpivoted)
