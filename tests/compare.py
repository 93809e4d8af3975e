"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from streamtally.plans.sql import with_shared_relations


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query that may use the shared relations, returning rows with UTC timestamps."""
    rows = connect(data_dir).sql(with_shared_relations(statement)).fetchall()
    return [
        tuple(
            v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v
            for v in row
        )
        for row in rows
    ]


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(map(_values_match, row, expected_row)), (
            row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    normalized = pa.table(columns, table.column_names)
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = normalized.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
