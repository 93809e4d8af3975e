"""Live jobs give the same result however the stream is cut, stopped and resumed."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamtally.functions.times import MINUTE
from streamtally.operators import timers
from streamtally.plans.catalog import all_queries
from streamtally.plans.live import serving
from streamtally.plans.live.messages import EVENT_PARSER
from streamtally.plans.sql import equivalent_sql
from streamtally.sources.archives import END_OF_TIME, ArchiveChanged
from streamtally.sources.streams import BATCH_BYTES_KEY
from streamtally.sources.tables import GAME_EVENTS, InputTable
from streamtally.streaming.clock import CLOCK
from streamtally.streaming.intake import Branch, start_branch
from streamtally.streaming.output import LiveJob, LiveOutput, replay_into
from tests.ahead import run_ahead
from tests.compare import assert_same_table, connect
from tests.feeds import StreamHarness
from tests.rows import make_event, collect_sorted_rows, settings, write_rows

QUERIES = all_queries()
SQL_STATEMENTS = equivalent_sql()
REPLAY_QUERY_NAMES = [
    name for name in SQL_STATEMENTS if "replay" in QUERIES[name].__code__.co_names
]
MAX_OUT_OF_ORDERNESS = 10 * MINUTE


def replay_with_crashes(
    folder: Path, spark, table: InputTable, data_dir: str, job: LiveJob
) -> LiveOutput:
    """Deliver the archive in three parts, somewhat out of order, and repeat the second."""
    archive = pq.read_table(table.path(data_dir))
    rows = archive.sort_by(
        [(name, "ascending") for name in table.arrival_order]
    ).to_pylist()
    if table.arrival_time:
        delivered = (
            row[table.arrival_time] + n % 3 * MAX_OUT_OF_ORDERNESS / 2
            for n, row in enumerate(rows)
        )
        rows = [
            row for _, row in sorted(zip(delivered, rows), key=lambda pair: pair[0])
        ]
    rows = [tuple(row.values()) for row in rows]
    third = len(rows) // 3
    feed = StreamHarness(spark, folder, table, job, MAX_OUT_OF_ORDERNESS)
    for part in (rows[:third], rows[third : 2 * third]):
        feed.put(part)
        feed.run()
    feed.forget_last_batch()
    feed.put(rows[2 * third :])
    feed.run(clock=END_OF_TIME)
    return feed.output


def test_a_large_archive_is_replayed_in_order_and_once_across_a_failure(
    spark, small_tables, tmp_path
):
    batches, failures, starts = [], [1], []

    def note(batch, batch_id):
        if batch_id in failures:
            raise RuntimeError(f"planned failure of batch {failures.pop()}")
        extent = (
            F.min("received_at"),
            F.max("received_at"),
            F.max(CLOCK),
            F.count("event_id"),
        )
        batches.extend(collect_sorted_rows(batch.agg(*extent)))

    def job(events, output):
        starts.append(events)
        branch = Branch("note", lambda stream: output.each_batch(stream, "note", note))
        return start_branch(events, output, EVENT_PARSER, branch)

    run = partial(
        replay_into, LiveOutput(spark, str(tmp_path)), GAME_EVENTS, small_tables, job
    )
    size = Path(GAME_EVENTS.path(small_tables)).stat().st_size
    with settings(spark, {BATCH_BYTES_KEY: size // 3 + 1}):
        with pytest.raises(Exception, match="planned failure"):
            run()
        run()
        run()
    firsts, lasts, clocks, counts = zip(*batches)
    assert len(starts) == 3
    assert clocks == (*lasts[:2], END_OF_TIME)
    assert all(last <= first for last, first in zip(lasts, firsts[1:]))
    assert sum(counts) == GAME_EVENTS.read(spark, small_tables).count()


@pytest.mark.parametrize("batch_bytes", [2000, 10**9])
def test_a_grown_archive_is_either_counted_or_refused(spark, tmp_path, batch_bytes):
    archive = Path(GAME_EVENTS.path(str(tmp_path)))
    archive.mkdir()

    def add(name: str, *scores: int) -> None:
        rows = [(score, *make_event("u", "t", score, score)) for score in scores]
        write_rows(archive / f"{name}.parquet", GAME_EVENTS, rows)

    def run(job) -> LiveOutput:
        output = LiveOutput(spark, f"{tmp_path}/{job.__name__}")
        with settings(spark, {BATCH_BYTES_KEY: batch_bytes}):
            return replay_into(output, GAME_EVENTS, str(tmp_path), job)

    add("a", 1)
    add("b", 2)
    run(serving.start_top_users)
    windowed = serving.hourly_totals_table(run(serving.start_hourly_totals))
    add("c", 100)
    unordered = run(serving.start_top_users)
    assert collect_sorted_rows(serving.top_users_table(unordered).read()) == [
        (1, "u", 103)
    ]
    assert not Path(unordered.path("_journal")).exists()
    with pytest.raises(ArchiveChanged, match="gained files"):
        run(serving.start_hourly_totals)
    assert collect_sorted_rows(windowed.read(), "total_score") == [(3,)]
    add("c", 100, 101)
    with pytest.raises(ArchiveChanged, match="c.parquet has changed"):
        run(serving.start_top_users)


@pytest.fixture(scope="module")
def troubled_results(request, spark, odd_tables, tmp_path_factory):
    folders = [tmp_path_factory.mktemp("troubled") for _ in REPLAY_QUERY_NAMES]

    def troubled_replay(*arguments) -> LiveOutput:
        return replay_with_crashes(folders.pop(), *arguments)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(timers, "BUSY_ARRIVALS", 50)
        for name in REPLAY_QUERY_NAMES:
            patch.setattr(f"{QUERIES[name].__module__}.replay", troubled_replay)
        with run_ahead(
            request, lambda name: QUERIES[name](spark, odd_tables).toArrow()
        ) as results:
            yield results


@pytest.mark.parametrize("name", REPLAY_QUERY_NAMES)
def test_stops_repeats_and_disorder_change_nothing(
    request, troubled_results, odd_tables, name
):
    expected = connect(odd_tables).sql(SQL_STATEMENTS[name]).to_arrow_table()
    assert_same_table(troubled_results[request.node.nodeid].result(), expected)
