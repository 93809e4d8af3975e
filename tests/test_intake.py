"""Each input record is read once and is either aggregated or routed to a side table."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from streamtally.functions.times import HOUR
from streamtally.plans.live import (
    closing_windows,
    corrections,
    cut_over,
    firing_logs,
    game_stats,
    leaderboard,
    ledger,
    messages,
    milestones,
    serving,
)
from streamtally.plans.text import live_words
from streamtally.sinks.text import read_window_lines
from streamtally.sources.tables import GAME_EVENTS, GAME_MESSAGES, TEXT_MESSAGES
from streamtally.streaming.clock import Clock
from tests.ahead import run_ahead
from tests.feeds import StreamHarness
from tests.rows import at, make_event, collect_sorted_rows

YEAR = 365 * 24 * 60
# Maps each windowed job to its input table, totals table and late-data table.
WINDOWED_JOBS = {
    serving.start_hourly_totals: (
        GAME_EVENTS,
        serving.hourly_totals_table,
        "dropped_events",
    ),
    corrections.start_corrected_totals: (
        GAME_EVENTS,
        corrections.corrected_totals_table,
        "corrected_totals_too_late",
    ),
    firing_logs.start_team_firings: (
        GAME_EVENTS,
        "team_firings",
        "team_firings_too_late",
    ),
    milestones.start_windowed_milestones: (
        GAME_EVENTS,
        "window_milestones",
        "window_milestones_too_late",
    ),
    closing_windows.start_sliding_scores: (
        GAME_EVENTS,
        "sliding_scores",
        "sliding_scores_too_late",
    ),
    closing_windows.start_deduplicated_scores: (
        GAME_MESSAGES,
        "deduplicated_scores",
        "deduplicated_scores_too_late",
    ),
    game_stats.start_game_stats: (
        GAME_MESSAGES,
        "game_stats_team",
        "game_stats_too_late",
    ),
}
MULTI_OUTPUT_JOBS = [
    leaderboard.start_leaderboard,
    game_stats.start_game_stats,
    milestones.start_team_milestones,
    messages.start_message_ingest,
    ledger.start_all_tables,
]


@pytest.fixture(scope="module")
def straggler_outcomes(request, spark, tmp_path_factory):
    folders = [tmp_path_factory.mktemp("stragglers") for _ in WINDOWED_JOBS]

    def run_job(job) -> tuple[set, list]:
        input_table, totals_table, late_table = WINDOWED_JOBS[job]
        harness = StreamHarness(spark, folders.pop(), input_table, job)
        harness.deliver(make_event("u", "prompt", 100, 602))
        late_events = [
            make_event("v", "still open", 100, 601),
            make_event("w", "closed", 100, 5),
        ]
        harness.deliver(*late_events, clock=at(2000))
        totals_df = (
            totals_table(harness.output).read()
            if callable(totals_table)
            else harness.output.read(totals_table)
        )
        team_col = "team_name" if input_table is GAME_EVENTS else "team"
        return set(collect_sorted_rows(totals_df, team_col)), collect_sorted_rows(
            harness.output.read(late_table), team_col
        )

    with run_ahead(request, run_job) as outcomes:
        yield outcomes


@pytest.mark.parametrize("job", WINDOWED_JOBS)
def test_late_row_is_counted_or_routed_to_late_table(request, straggler_outcomes, job):
    counted_teams, too_late_teams = straggler_outcomes[request.node.nodeid].result()
    assert (counted_teams, too_late_teams) == (
        {("prompt",), ("still open",)},
        [("closed",)],
    )


@pytest.fixture(scope="module")
def rows_read(request, spark, tmp_path_factory):
    folders = [tmp_path_factory.mktemp("reads") for _ in MULTI_OUTPUT_JOBS]
    counters = {job: spark.sparkContext.accumulator(0) for job in MULTI_OUTPUT_JOBS}

    def run_job(job) -> int:
        counter = counters[job]

        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        harness = StreamHarness(spark, folders.pop(), GAME_MESSAGES, job)
        stream = harness.source.stream
        harness.source = replace(
            harness.source, stream=stream.mapInArrow(count_rows, stream.schema)
        )
        events = [
            make_event("u", "t", 5000, minute, received=200) for minute in (1, 199, 200)
        ]
        harness.put([*harness.rows_for(*events), (-1, at(3), b"made-up junk", None)])
        harness.run(clock=at(2000))
        return counter.value

    with run_ahead(request, run_job) as counts:
        yield counts


@pytest.mark.parametrize("job", MULTI_OUTPUT_JOBS)
def test_each_message_is_read_once(request, rows_read, job):
    assert rows_read[request.node.nodeid].result() == 4


def test_malformed_and_future_messages_do_not_close_windows(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, GAME_MESSAGES, closing_windows.start_deduplicated_scores
    )
    events = [
        make_event("u", "t", 1, 0),
        make_event("u", "t", 50, 0, received=500 * YEAR),
    ]
    harness.put([*harness.rows_for(*events), (-1, at(YEAR), None, None)])
    harness.run()
    harness.deliver(make_event("u", "t", 200, 1), clock=at(180))
    assert collect_sorted_rows(
        harness.output.read("deduplicated_scores"), "total_score"
    ) == [(201,)]
    assert collect_sorted_rows(
        harness.output.read("deduplicated_scores_too_late"), "score"
    ) == [(50,)]
    assert collect_sorted_rows(
        harness.output.read("deduplicated_scores_rejects"), "message_id"
    ) == [(-1,)]


def test_pre_epoch_event_is_recorded_instead_of_silently_dropped(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, GAME_EVENTS, serving.start_hourly_totals)
    harness.deliver(make_event("u", "t", 7, -60 * YEAR))
    assert collect_sorted_rows(harness.output.read("dropped_events"), "score") == [(7,)]


def test_clock_tracks_slowest_partition_until_idle_timeout():
    clock, no_delay = Clock(), timedelta(0)
    clock.follow({"slow": 10, "fast": 500}, no_delay, patience=HOUR)
    clock.follow({"fast": 900}, no_delay, patience=HOUR)
    assert clock.time == 10
    time.sleep(0.02)
    clock.follow({"fast": 950}, no_delay, patience=timedelta(milliseconds=10))
    clock.follow({"slow": 20}, no_delay, patience=HOUR)
    assert clock.time == 950


def test_late_message_rewrites_window_word_counts(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, TEXT_MESSAGES, live_words.start_streaming_word_count
    )
    harness.put([(1, at(0), b"a b", None), (2, at(16), b"c", None)])
    harness.run()
    harness.put([(3, at(1), b"b", None), (4, at(6), b"d", None)])
    harness.run()
    harness.forget_last_batch()
    harness.run()
    lines_df = read_window_lines(spark, harness.output.path("word_counts"))
    assert collect_sorted_rows(lines_df) == [
        (at(0), "a: 1"),
        (at(0), "b: 2"),
        (at(5), "d: 1"),
    ]
    assert (
        len(list(Path(harness.output.path("word_counts")).glob("window=*/part-*"))) == 2
    )


def test_late_message_adds_trend_and_retracts_next_window_trend(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, TEXT_MESSAGES, live_words.start_trending_words
    )
    table = live_words.trending_words_table(harness.output)
    harness.put(
        [(1, at(0), b"a", None), (2, at(5), b"a " * 6, None), (3, at(16), b"c", None)]
    )
    harness.run()
    assert collect_sorted_rows(table.read()) == [(at(5), "a", 6, 1)]
    harness.put([(4, at(1), b"a " * 4, None)])
    harness.run()
    assert collect_sorted_rows(table.read()) == [(at(0), "a", 5, 0)]


def test_cutover_backfills_once_and_counts_skipped_rows_per_source(spark, tmp_path):
    log_path = tmp_path / "log.csv"
    log_path.write_text("u,t,1,5\nu,t,20,9999999999999\nmade-up junk\n")

    def start_job(source, output, cutover_time=at(10)):
        return cut_over.start_cut_over(source, output, str(log_path), cutover_time)

    harness = StreamHarness(spark, tmp_path, GAME_MESSAGES, start_job)
    harness.deliver(make_event("u", "t", 300, 9), make_event("u", "t", 4000, 10))
    harness.deliver(make_event("v", "t", 7, 11))
    totals_df = cut_over.cutover_totals_table(harness.output).read()
    assert collect_sorted_rows(totals_df) == [("u", 1, 4000, 4001), ("v", 0, 7, 7)]
    assert collect_sorted_rows(
        harness.output.read("outcomes").groupBy("source", "outcome").sum()
    ) == [
        ("logs", "counted", 1),
        ("logs", "malformed", 1),
        ("logs", "skipped", 1),
        ("stream", "counted", 2),
        ("stream", "skipped", 1),
    ]
    with pytest.raises(ValueError, match="another cut-over"):
        start_job(harness.source, harness.output, at(20))
