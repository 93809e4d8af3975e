"""Helpers for building small test inputs and collecting results as plain Python values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from streamtally.functions.times import to_epoch_millis
from streamtally.sources import tables
from streamtally.sources.tables import GAME_EVENTS, InputTable

ALL_TABLES = [value for value in vars(tables).values() if isinstance(value, InputTable)]
MIDNIGHT = datetime(2024, 11, 3, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def at(minutes: float, microseconds: int = 0) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes, microseconds=microseconds)


def write_rows(path: Path, table: InputTable, rows: Iterable[tuple]) -> None:
    columns = (column.split() for column in table.schema.split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_table(folder: Path, table: InputTable, rows: Iterable[tuple]) -> str:
    """Write ``rows`` as one of the standard tables and return the data directory."""
    write_rows(Path(table.path(str(folder))), table, rows)
    return str(folder)


def make_event(
    user: str, team: str, score: int, minute: float, received: float | None = None
) -> tuple:
    """Build an event with times in minutes after midnight; ``received`` defaults to ``minute``."""
    return user, team, score, at(minute), at(minute if received is None else received)


def write_events(folder: Path, events: Iterable[tuple]) -> str:
    return write_table(
        folder, GAME_EVENTS, [(n, *event) for n, event in enumerate(events)]
    )


def event_to_message(message_id: int, event: tuple) -> tuple:
    user, team, score, event_time, publish_time = event
    ms = to_epoch_millis(event_time)
    return (
        message_id,
        publish_time,
        f"{user},{team},{score},{ms}".encode(),
        {"timestamp_ms": str(ms)},
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_nulls_first_key
    )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(collect_sorted_rows(df))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
