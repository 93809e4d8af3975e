"""Helpers for daily loads, which partition events by UTC arrival date."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.times import utc_day
from streamtally.storage import Location, write_once
from streamtally.workspace import scratch_folder


class LoadChangedError(ValueError):
    """Raised when a previously loaded day is reprocessed with different data."""


def with_load_day(events_df: DataFrame, before: date | None = None) -> DataFrame:
    """Add ``load_day``, excluding days on or after ``before`` so a later run can load them."""
    if before:
        events_df = events_df.where(
            F.col("received_at") < datetime.combine(before, time(), timezone.utc)
        )
    return events_df.withColumn("load_day", utc_day("received_at"))


def day_to_commit_id(day: date) -> int:
    """Convert a date to an integer commit ID in YYYYMMDD format."""
    return day.year * 10_000 + day.month * 100 + day.day


def for_each_day(
    df: DataFrame, target_dir: str, process_day: Callable[[DataFrame, date], None]
) -> None:
    """Call ``process_day`` with the rows of each ``load_day``, in date order.

    Rows are partitioned by day in one pass, so a multi-day backfill reads the input once.
    Each load's row count and checksum are recorded in ``target_dir``. On a mismatch, such as after
    a partial day was loaded, ``LoadChangedError`` is raised before any day is processed.
    """
    spark = df.sparkSession
    fingerprint_dir = Location(spark, f"{target_dir}/_loads")
    with scratch_folder(spark, "loads") as staging_dir:
        df.write.partitionBy("load_day").parquet(staging_dir)
        staged_df = spark.read.schema(df.schema).parquet(staging_dir)
        checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38)"))
        fingerprint_expr = F.format_string(
            "%d rows with checksum %s", F.count("*"), checksum
        )
        daily_fingerprints = sorted(
            staged_df.groupBy("load_day").agg(fingerprint_expr).collect()
        )
        for day, fingerprint in daily_fingerprints:
            fingerprint_file = fingerprint_dir / str(day)
            if (
                fingerprint_file.exists()
                and (expected := fingerprint_file.read_bytes().decode()) != fingerprint
            ):
                raise LoadChangedError(
                    f"{day} was loaded into {target_dir} as {expected}, but is now {fingerprint}; "
                    "load a day only when it is complete, and rebuild this output"
                )
        for day, fingerprint in daily_fingerprints:
            write_once(fingerprint_dir / str(day), fingerprint.encode())
            process_day(staged_df.where(F.col("load_day") == day), day)
