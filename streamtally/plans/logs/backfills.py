"""Backfill the streaming statistics from the log files, with no lateness limit."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.times import HOUR
from streamtally.operators.events import filter_by_period
from streamtally.operators.outliers import (
    OUTLIER_WEIGHT,
    sum_unflagged_team_scores,
    find_outliers_across_teams,
)
from streamtally.operators.sessions import (
    SESSION_GAP,
    SESSION_REPORT_WINDOW,
    compute_mean_session_lengths,
    sessions,
    overlapping_window_starts,
)
from streamtally.operators.totals import WINDOW_KEYS, with_window_start, sum_scores
from streamtally.plans.logs.reading import GameLogs
from streamtally.sinks.tables import KeyedTable
from streamtally.sources.tables import GAME_LOG_LINES
from streamtally.sources.text_files import unpacked_lines
from streamtally.workspace import materialize, new_folder, scratch_folder

log = logging.getLogger(__name__)


def clean_scores_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "window_start timestamp, team string, total_score bigint"
    return KeyedTable(spark, path, schema, [*WINDOW_KEYS, "team"])


def session_length_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "window_start timestamp, session_count bigint, mean_duration double"
    return KeyedTable(spark, path, schema, WINDOW_KEYS)


def run_clean_team_scores(
    spark: SparkSession,
    input_path: str,
    output: str,
    size: timedelta = HOUR,
    weight: float = OUTLIER_WEIGHT,
    rejects: str | None = None,
) -> dict[str, int]:
    """Overwrite team totals, excluding suspected bots, for every window with events in the input.

    A team's row is deleted if all its scores come from flagged users. Other windows in the table
    at ``output`` are unchanged. Returns the line counts and the flagged user count.
    """
    logs = GameLogs(spark, input_path)
    with scratch_folder(spark, "clean_team_scores") as staging_dir:
        events_df = with_window_start(filter_by_period(logs.events), size)
        user_scores_df = materialize(
            sum_scores(events_df, *WINDOW_KEYS, "user", "team"), f"{staging_dir}/shares"
        )
        outliers_df = find_outliers_across_teams(
            user_scores_df, WINDOW_KEYS, "user", weight
        )
        flagged_df = materialize(outliers_df, f"{staging_dir}/flagged")
        totals_df = sum_unflagged_team_scores(
            user_scores_df, flagged_df, WINDOW_KEYS, "user", "team"
        )
        clean_scores_table(spark, output).replace(
            user_scores_df.select(*WINDOW_KEYS).distinct(), totals_df
        )
        counts = {**logs.report(rejects), "flagged_users": flagged_df.count()}
    log.info("recomputed %s: %s", output, counts)
    return counts


def run_mean_session_length(
    spark: SparkSession,
    input_path: str,
    output: str,
    gap: timedelta = SESSION_GAP,
    size: timedelta = SESSION_REPORT_WINDOW,
    rejects: str | None = None,
) -> dict[str, int]:
    """Overwrite the mean session length for every window that overlaps a session in the input.

    If no session ends in an overlapped window, its row is deleted, because a session that appeared to
    end there has since been extended. Other windows in the table at ``output`` are unchanged.
    """
    logs = GameLogs(spark, input_path)
    with scratch_folder(spark, "mean_session_length") as staging_dir:
        sessions_df = materialize(
            sessions(filter_by_period(logs.events), ["user"], gap).drop("user"),
            staging_dir,
        )
        windows_df = sessions_df.select(
            F.explode(overlapping_window_starts(size)).alias("window_start")
        ).distinct()
        session_length_table(spark, output).replace(
            windows_df, compute_mean_session_lengths(sessions_df, size)
        )
    return logs.report(rejects)


def clean_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly team totals from the log files, excluding each hour's suspected bots."""
    output_path = new_folder(spark, "clean_team_scores")
    with unpacked_lines(spark, GAME_LOG_LINES, data_dir) as input_path:
        run_clean_team_scores(spark, input_path, output_path)
    return clean_scores_table(spark, output_path).read()


def mean_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session count and mean duration in minutes from the logs, by half hour of session end."""
    output_path = new_folder(spark, "mean_session_length")
    with unpacked_lines(spark, GAME_LOG_LINES, data_dir) as input_path:
        run_mean_session_length(spark, input_path, output_path)
    return session_length_table(spark, output_path).read()
