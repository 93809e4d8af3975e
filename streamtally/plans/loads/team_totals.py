"""Append or restate team totals from daily loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.totals import (
    with_window_start,
    sum_scores,
    count_and_sum_scores,
)
from streamtally.plans.events import game_events
from streamtally.plans.loads.days import day_to_commit_id, for_each_day, with_load_day
from streamtally.sinks.tables import AppendTable, KeyedTable
from streamtally.workspace import new_folder

DAILY_SCHEMA = "load_day date, team_name string, event_count bigint, total_score bigint"
HOURLY_KEY = ["window_start", "team_name"]
HOURLY_SCHEMA = "window_start timestamp, team_name string, total_score bigint"
CHANGE_SCHEMA = "load_day date, window_start timestamp, team_name string, old_total bigint, new_total bigint"


def run_daily_totals(
    events: DataFrame, path: str, before: date | None = None
) -> AppendTable:
    """Append each day's team totals to the table at ``path``, which is created on first use.

    Days must be complete; use ``before`` to exclude incomplete ones. Reloading a day is a no-op,
    or raises ``LoadChangedError`` if its totals differ.
    """
    table = AppendTable(events.sparkSession, path, DAILY_SCHEMA)
    totals_df = count_and_sum_scores(
        with_load_day(events, before), "load_day", "team_name"
    )
    for_each_day(
        totals_df, path, lambda day_df, day: table.append(day_df, day_to_commit_id(day))
    )
    return table


def restated_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/hourly_totals", HOURLY_SCHEMA, HOURLY_KEY)


def run_restatement(
    events: DataFrame, folder: str, before: date | None = None
) -> AppendTable:
    """Merge complete days of events into ``hourly_totals``, and return the changelog table.

    Days must be loaded in date order; use ``before`` to exclude incomplete ones. Reloading a day
    is a no-op, or raises ``LoadChangedError`` if its totals differ.
    """
    totals_table = restated_totals_table(events.sparkSession, folder)
    changelog_table = AppendTable(
        events.sparkSession, f"{folder}/changes", CHANGE_SCHEMA
    )

    def restate_totals(increments_df: DataFrame, day: date) -> None:
        commit_id = day_to_commit_id(day)
        if commit_id <= (totals_table.latest() or 0):
            if not changelog_table.has(commit_id):
                raise ValueError(f"the load of {day} comes after that of a later day")
            return
        existing_df = totals_table.read(
            matching=increments_df.select(*HOURLY_KEY)
        ).toDF(*HOURLY_KEY, "old_total")
        new_total = F.coalesce("old_total", F.lit(0)) + F.col("total_score")
        changed_df = increments_df.join(existing_df, HOURLY_KEY, "left").withColumn(
            "new_total", new_total
        )
        # Write the changelog first: it is computed from the totals as they were before the upsert.
        changelog_table.append(changed_df.drop("total_score"), commit_id)
        committed_df = changelog_table.read_commit(commit_id)
        totals_table.upsert(
            committed_df.select(*HOURLY_KEY, F.col("new_total").alias("total_score")),
            commit_id,
        )

    daily_increments_df = sum_scores(
        with_window_start(with_load_day(events, before)), "load_day", *HOURLY_KEY
    )
    for_each_day(daily_increments_df, folder, restate_totals)
    return changelog_table


def restate_hourly_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of hourly team totals across all daily loads."""
    return run_restatement(
        game_events(spark, data_dir), new_folder(spark, "restatement")
    ).read()
