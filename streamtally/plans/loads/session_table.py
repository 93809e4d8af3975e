"""Incrementally merge daily loads into a session table without rereading earlier events."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.sessions import (
    SESSION_MEASURES,
    SESSION_GAP,
    assign_session_numbers,
    sessions,
)
from streamtally.operators.totals import Measures
from streamtally.plans.events import game_events
from streamtally.plans.loads.days import for_each_day, with_load_day
from streamtally.sinks.tables import DELETED, KeyedTable
from streamtally.workspace import new_folder

SESSION_SCHEMA = (
    "user_name string, session_start timestamp, session_end timestamp, event_count bigint, "
    "first_load_day date, last_load_day date"
)
LOAD_DAY_MEASURES: Measures = {"first_load_day": F.min, "last_load_day": F.max}


def run_merge_sessions(
    events: DataFrame,
    path: str,
    gap: timedelta = SESSION_GAP,
    before: date | None = None,
) -> KeyedTable:
    """Idempotently merge complete days of events into the session table at ``path``.

    Use ``before`` to exclude incomplete days. Reloading a day with different sessions raises
    ``LoadChangedError``.
    """
    table = KeyedTable(
        events.sparkSession, path, SESSION_SCHEMA, ["user_name", "session_start"]
    )

    def merge_day(day_df: DataFrame, day: date) -> None:
        merged_days = table.notes().get("days", [])
        if day.isoformat() in merged_days:
            return
        incoming_df = day_df.withColumns(
            dict.fromkeys(LOAD_DAY_MEASURES, F.col("load_day"))
        )
        existing_df = table.read(matching=day_df.select("user_name"))
        table.upsert(
            _compute_session_changes(existing_df, incoming_df),
            days=[*merged_days, day.isoformat()],
        )

    daily_sessions_df = sessions(
        with_load_day(events, before), ["user_name", "load_day"], gap
    )
    for_each_day(daily_sessions_df, path, merge_day)
    return table


def _compute_session_changes(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return upserts for new or updated sessions, and tombstones for the sessions merged into them."""
    is_existing = F.col("load_day").isNull()
    changed_df = (
        assign_session_numbers(
            existing_df.unionByName(incoming_df, allowMissingColumns=True),
            ["user_name"],
        )
        .groupBy("user_name", "session_no")
        .agg(
            *(
                agg_fn(name).alias(name)
                for name, agg_fn in {**SESSION_MEASURES, **LOAD_DAY_MEASURES}.items()
            ),
            F.collect_list(F.when(is_existing, F.col("session_start"))).alias(
                "stored_starts"
            ),
            F.bool_and(is_existing).alias("is_untouched"),
        )
        .where(~F.col("is_untouched"))
    )
    session_starts = F.explode(F.array_union("stored_starts", F.array("session_start")))
    return changed_df.withColumn("start", session_starts).select(
        "user_name",
        F.col("start").alias("session_start"),
        "session_end",
        "event_count",
        *LOAD_DAY_MEASURES,
        (F.col("start") != changed_df["session_start"]).alias(DELETED),
    )


def merge_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session table after all daily loads, with each session's first and last load day."""
    return run_merge_sessions(
        game_events(spark, data_dir), new_folder(spark, "sessions")
    ).read()
