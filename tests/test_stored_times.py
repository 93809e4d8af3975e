"""Test that Parquet timestamp columns have min/max statistics so readers can skip irrelevant windows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from streamtally.plans.live.firing_logs import start_team_firings
from streamtally.session import PARQUET_TIMESTAMP_CONF
from streamtally.sinks.tables import save_snapshot
from streamtally.sources.tables import GAME_EVENTS
from tests.feeds import StreamHarness
from tests.rows import at, make_event


def read_column_bounds(folder: Path | str, column: str) -> tuple:
    bounds = []
    for footer in map(pq.read_metadata, Path(folder).rglob("part-*.parquet")):
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            statistics = row_group.column(footer.schema.names.index(column)).statistics
            bounds += [statistics.min, statistics.max]
    return min(bounds), max(bounds)


def test_snapshot_writes_timestamp_statistics(spark, tmp_path):
    df = spark.createDataFrame(
        [(at(0),), (at(60),), (at(5),)], "window_start timestamp"
    )
    save_snapshot(df, str(tmp_path))
    assert read_column_bounds(tmp_path, "window_start") == (at(0), at(60))


def test_streaming_job_writes_timestamp_statistics_without_session_config(
    spark, tmp_path
):
    unconfigured_session = spark.newSession()
    for conf_key in PARQUET_TIMESTAMP_CONF:
        unconfigured_session.conf.unset(conf_key)
    harness = StreamHarness(
        unconfigured_session, tmp_path, GAME_EVENTS, start_team_firings
    )
    harness.deliver(
        make_event("ann", "red", 1, 1), make_event("ann", "red", 2, 61), clock=at(130)
    )
    assert read_column_bounds(harness.output.path("team_firings"), "window_start") == (
        at(0),
        at(60),
    )
