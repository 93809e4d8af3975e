"""Event-time windows that close according to the source clock.

Lateness is determined at ingestion, by comparing a row's arrival time with its window's
deadline. Spark's watermark only controls when a completed window is emitted and its state
is evicted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.times import EPOCH, shift, window_start
from streamtally.operators.totals import with_window_start
from streamtally.streaming.clock import CLOCK, MIN_CLOCK_TIME, IS_ACCEPTED

# Default for how long a window accepts late events after it ends.
ALLOWED_LATENESS = timedelta(minutes=120)
NO_LATENESS = timedelta(0)


def window_expiry(window_size: timedelta, lateness: timedelta = NO_LATENESS) -> Column:
    """Return the time at which the window containing ``event_time`` stops accepting rows."""
    if lateness < NO_LATENESS:
        raise ValueError("the allowed lateness cannot be negative")
    return shift(window_start("event_time", window_size), window_size + lateness)


def watermark_deadline(deadline: Column) -> Column:
    """Treat deadlines at or before the epoch as expired, since Spark's watermark starts there."""
    return F.when(deadline > EPOCH, deadline).otherwise(
        F.timestamp_micros(F.lit(MIN_CLOCK_TIME))
    )


def with_watermark(stream: DataFrame) -> DataFrame:
    """Set a watermark on the clock of all rows, then filter to the rows the branch accepts.

    The observed row count in the progress reports also prevents Spark from pushing filters below
    the watermark.
    """
    watermarked_df = stream.withWatermark(CLOCK, "0 seconds")
    return watermarked_df.observe("source", F.count("*").alias("rows")).where(
        IS_ACCEPTED
    )


def with_deadline(stream: DataFrame, name: str, deadline: Column) -> DataFrame:
    """Replace the clock column with a deadline column that the watermark is compared against.

    An aggregation grouped by ``name`` finalizes a group once the clock reaches its deadline.
    Spark identifies the watermark column by its metadata, which is copied to the new column.
    """
    deadline_col = deadline.alias(name, metadata=stream.schema[CLOCK].metadata)
    return stream.select(
        *(c for c in stream.columns if c not in (CLOCK, name)), deadline_col
    )


def is_within_lateness(
    arrival_col: str, window_size: timedelta, lateness: timedelta = NO_LATENESS
) -> Column:
    """Return whether a row arrived before ``window_start + window_size + lateness``."""
    return F.col(arrival_col) < shift("window_start", window_size + lateness)


def assign_open_windows(
    stream: DataFrame, window_size: timedelta, lateness: timedelta = NO_LATENESS
) -> DataFrame:
    """Return a branch's accepted rows with ``window_start`` and the ``closes_at`` deadline."""
    return with_deadline(
        with_window_start(with_watermark(stream), window_size),
        "closes_at",
        window_expiry(window_size, lateness),
    )
