"""Parse raw lines and messages into typed score events."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.numbers import parse_integer
from streamtally.functions.text import decode_utf8, trim_padding
from streamtally.functions.times import to_epoch_millis, parse_local_minute

# The message attribute that carries the event time, in epoch milliseconds.
TIME_ATTRIBUTE = "timestamp_ms"
# Default time range for batch jobs, in the game's time zone.
EARLIEST_MINUTE = "1970-01-01-00-00"
LATEST_MINUTE = "2100-01-01-00-00"

EVENT_FIELDS = ("user", "team", "score", "timestamp_ms")
REJECT_REASONS = ("too_few_fields", "bad_score", "bad_time")


def parse_lines(df: DataFrame, line_col: Column | str = "line_text") -> DataFrame:
    """Parse ``user,team,score,epoch_ms[,...]`` lines, adding the fields and a ``reject_reason``.

    The reason is null for valid lines, and otherwise the first of ``REJECT_REASONS`` that applies.
    A CSV reader is not used because quotes are literal characters and empty names are valid.
    """
    user, team, score, timestamp = (F.get("_fields", index) for index in range(4))
    event = F.struct(
        trim_padding(user).alias("user"),
        trim_padding(team).alias("team"),
        parse_integer(score, "int").alias("score"),
        parse_integer(timestamp, "bigint").alias("timestamp_ms"),
        timestamp.isNull().alias("_is_short"),
    )
    reason = (
        F.when(F.col("_is_short"), "too_few_fields")
        .when(F.col("score").isNull(), "bad_score")
        .when(F.col("timestamp_ms").isNull(), "bad_time")
    )
    # The generator blocks predicate pushdown; with a projection, each filter would reparse the line.
    return (
        df.withColumn("_fields", F.split(line_col, ",", 5))
        .select(*df.columns, F.inline(F.array(event)))
        .withColumn("reject_reason", reason)
        .drop("_is_short")
    )


def parse_time_attribute(name: str = TIME_ATTRIBUTE) -> Column:
    """Parse a message's event time, returning null unless the attribute is 1 to 14 ASCII digits."""
    text = F.try_element_at("attributes", F.lit(name))
    return F.timestamp_millis(
        F.when(text.rlike(r"\A[0-9]{1,14}\z"), text.try_cast("bigint"))
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the payload fields, ``event_time`` from the time attribute, and a ``reject_reason``."""
    reason = F.coalesce(
        F.when(F.col("payload").isNull(), "no_payload"),
        "reject_reason",
        F.when(F.col("event_time").isNull(), "bad_time_attribute"),
    )
    timestamped_df = messages.withColumn("event_time", parse_time_attribute())
    return parse_lines(timestamped_df, decode_utf8("payload")).withColumn(
        "reject_reason", reason
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``reject_reason`` column."""
    return parsed_df.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that have a ``reject_reason``."""
    return parsed_df.where(F.col("reject_reason").isNotNull())


def filter_by_period(
    events: DataFrame, start: str = EARLIEST_MINUTE, stop: str = LATEST_MINUTE
) -> DataFrame:
    """Keep events strictly between ``start`` and ``stop`` (local time) and add ``event_time``."""
    start_ms, stop_ms = (
        to_epoch_millis(parse_local_minute(bound)) for bound in (start, stop)
    )
    event_ms = F.col("timestamp_ms")
    in_range = (event_ms > start_ms) & (event_ms < stop_ms)
    # The guard keeps the conversion from overflowing if Spark reorders it before the filter.
    return events.where(in_range).withColumn(
        "event_time", F.timestamp_millis(F.when(in_range, event_ms))
    )


def is_complete() -> Column:
    """Return whether a typed game event has a non-null user, team, score and event time."""
    return reduce(
        and_, map(F.isnotnull, ("user_name", "team_name", "score", "event_time"))
    )


def filter_complete_events(events: DataFrame) -> DataFrame:
    return events.where(is_complete())
