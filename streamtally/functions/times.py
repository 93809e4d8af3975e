"""Timestamp expressions that use epoch time to stay independent of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Time zone for parsing and formatting game timestamps, and their output format.
GAME_TIMEZONE = "America/Los_Angeles"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def to_micros(duration: timedelta) -> int:
    """Convert a window size, gap or delay to microseconds. The duration must be positive."""
    if duration <= timedelta(0):
        raise ValueError(f"a length of time must be positive, got {duration}")
    return duration // MICROSECOND


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MILLISECOND


def parse_local_minute(text: str, zone: str = GAME_TIMEZONE) -> datetime:
    """Parse ``yyyy-MM-dd-HH-mm`` as a local time in ``zone`` and convert it to UTC.

    Ambiguous times resolve to their first occurrence. Times in a DST gap raise ``ValueError``.
    """
    if not re.fullmatch(r"[0-9]{4}(-[0-9]{2}){4}", text):
        raise ValueError(f"{text!r} is not of the form yyyy-MM-dd-HH-mm")
    local_dt = datetime.strptime(text, "%Y-%m-%d-%H-%M")
    utc_dt = local_dt.replace(tzinfo=ZoneInfo(zone)).astimezone(timezone.utc)
    if utc_dt.astimezone(ZoneInfo(zone)).replace(tzinfo=None) != local_dt:
        raise ValueError(f"{text!r} does not exist in {zone}")
    return utc_dt


def shift(time: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration.

    Uses epoch microseconds because interval arithmetic depends on the session time zone.
    """
    return F.timestamp_micros(F.unix_micros(time) + offset // MICROSECOND)


def window_start(time: Column | str, size: timedelta) -> Column:
    """Return the start of the half-open, epoch-aligned tumbling window containing ``time``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(size)))
    )


def sliding_window_starts(
    time: Column | str, size: timedelta, slide: timedelta
) -> Column:
    """Return the start times of all sliding windows containing ``time``."""
    n_windows, remainder = divmod(to_micros(size), to_micros(slide))
    if remainder:
        raise ValueError("the window size must be a multiple of the slide")
    return F.array(
        *(shift(window_start(time, slide), -step * slide) for step in range(n_windows))
    )


def window_start_for_end(end: Column | str, size: timedelta) -> Column:
    """Return the start of the window containing the last microsecond before ``end`` (exclusive)."""
    return window_start(shift(end, -MICROSECOND), size)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in multiples of ``unit``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), to_micros(unit))


def utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(time), to_micros(DAY)).cast("int")
    )


def local_day(time: Column | str, zone: str = GAME_TIMEZONE) -> Column:
    """Return the date of a timestamp in ``zone``, accounting for 23- and 25-hour DST days."""
    return utc_day(F.from_utc_timestamp(time, zone))


def format_time(
    time: Column | str, zone: str = GAME_TIMEZONE, pattern: str = TIME_FORMAT
) -> Column:
    """Format a timestamp using ``to_csv``, which unlike ``date_format`` accepts a time zone."""
    return F.to_csv(F.struct(time), {"timestampFormat": pattern, "timeZone": zone})
