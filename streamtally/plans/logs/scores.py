"""User and team totals from the log files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import format_record
from streamtally.functions.times import HOUR, format_time
from streamtally.operators.events import (
    EARLIEST_MINUTE,
    LATEST_MINUTE,
    filter_by_period,
)
from streamtally.operators.totals import (
    with_window_start,
    sum_scores,
    count_and_sum_scores,
)
from streamtally.plans.events import read_log_events
from streamtally.plans.logs.reading import GameLogs
from streamtally.sinks.text import (
    read_output_lines,
    read_window_lines,
    write_lines,
    write_window_lines,
)
from streamtally.sources.tables import GAME_LOG_LINES
from streamtally.sources.text_files import unpacked_lines
from streamtally.workspace import new_folder

# Default contest period, in the game's time zone. It lasts 25 hours because DST ends during it.
CONTEST_START = "2024-11-02-16-10"
CONTEST_STOP = "2024-11-03-16-10"


def run_user_scores(
    spark: SparkSession,
    input_path: str,
    output: str,
    shards: int | None = None,
    rejects: str | None = None,
) -> dict[str, int]:
    """Write each user's total score as a labelled line, and return the line counts."""
    logs = GameLogs(spark, input_path)
    line = format_record({"total_score": F.col("total_score"), "user": F.col("user")})
    write_lines(
        sum_scores(logs.events, "user").withColumn("output_line", line), output, shards
    )
    return logs.report(rejects)


def run_hourly_team_scores(
    spark: SparkSession,
    input_path: str,
    output: str,
    size: timedelta = HOUR,
    start: str = EARLIEST_MINUTE,
    stop: str = LATEST_MINUTE,
    shards: int = 3,
    rejects: str | None = None,
) -> dict[str, int]:
    """Write the team totals of each window to its own folder, and return the line counts.

    Daily files also contain late events from other days; ``start`` and ``stop`` filter those out.
    """
    logs = GameLogs(spark, input_path)
    totals = team_totals(logs.events, size, start, stop)
    line = format_record(
        {
            "window_start": format_time("window_start"),
            "total_score": F.col("total_score"),
            "team": F.col("team"),
        }
    )
    write_window_lines(totals.withColumn("output_line", line), output, size, shards)
    return logs.report(rejects)


def team_totals(
    events: DataFrame,
    size: timedelta = HOUR,
    start: str = EARLIEST_MINUTE,
    stop: str = LATEST_MINUTE,
) -> DataFrame:
    """Compute ``total_score`` per ``window_start`` and ``team`` for log events in a period."""
    return sum_scores(
        with_window_start(filter_by_period(events, start, stop), size),
        "window_start",
        "team",
    )


def user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user score job on the log files and read back each user's total."""
    output = new_folder(spark, "user_scores")
    with unpacked_lines(spark, GAME_LOG_LINES, data_dir) as input_path:
        run_user_scores(spark, input_path, output)
    return _parse_totals(read_output_lines(spark, output), "user")


def hourly_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the team score job on the log files and read back each team's hourly totals."""
    output = new_folder(spark, "hourly_team_scores")
    with unpacked_lines(spark, GAME_LOG_LINES, data_dir) as input_path:
        run_hourly_team_scores(spark, input_path, output)
    return _parse_totals(read_window_lines(spark, output), "team", "window_start")


def team_scores_in_range(
    spark: SparkSession,
    data_dir: str,
    start: str = CONTEST_START,
    stop: str = CONTEST_STOP,
) -> DataFrame:
    """Return team totals for a contest period (``yyyy-MM-dd-HH-mm`` in the game's time zone)."""
    return count_and_sum_scores(
        filter_by_period(read_log_events(spark, data_dir), start, stop), "team"
    )


def _parse_totals(lines: DataFrame, key_col: str, *passthrough_cols: str) -> DataFrame:
    pattern = rf"(?s)total_score: (-?[0-9]+), {key_col}: (.*)"
    return lines.select(
        *passthrough_cols,
        F.regexp_extract("output_line", pattern, 2).alias(key_col),
        F.regexp_extract("output_line", pattern, 1).cast("bigint").alias("total_score"),
        "output_line",
    )
