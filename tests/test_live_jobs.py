"""Tests for trigger timing, late and rejected records, and state eviction in streaming jobs."""

from __future__ import annotations

import time
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from streamtally.functions.times import EPOCH, HOUR, MINUTE, SECOND
from streamtally.plans.basics.streams import (
    triggered_team_totals,
    windowed_table_append,
)
from streamtally.plans.live import (
    closing_windows,
    corrections,
    firing_logs,
    game_stats,
    leaderboard,
    messages,
    milestones,
    serving,
)
from streamtally.plans.text import live_words
from streamtally.sources.streams import BATCH_BYTES_KEY
from streamtally.sources.tables import (
    GAME_EVENTS,
    GAME_MESSAGES,
    TEXT_MESSAGES,
    USER_LABELS,
)
from streamtally.streaming.firings import WindowTiming
from streamtally.streaming.output import replay
from tests.compare import query_duckdb
from tests.feeds import StreamHarness, count_state_rows
from tests.rows import (
    event_to_message,
    at,
    make_event,
    collect_sorted_rows,
    settings,
    write_events,
    write_table,
)

SHORT_WINDOWS = WindowTiming(size=20 * MINUTE, lateness=HOUR)


@pytest.fixture
def feed(spark, tmp_path):
    def make_harness(table, start_job, **options):
        return StreamHarness(spark, tmp_path, table, partial(start_job, **options))

    return make_harness


def test_window_fires_early_on_time_and_late_then_expires(feed):
    harness = feed(GAME_EVENTS, firing_logs.start_team_firings, timing=SHORT_WINDOWS)

    def read_firings():
        return collect_sorted_rows(
            harness.output.read("team_firings"), "fired_at", "timing", "total_score"
        )

    harness.deliver(
        make_event("u", "red", 3, 1), make_event("u", "red", 4, 2), clock=at(19)
    )
    assert read_firings() == [(at(6), "EARLY", 7)]
    harness.deliver(clock=at(20))
    assert read_firings()[1:] == [(at(20), "ON_TIME", 7)]
    late_events = [make_event("u", "red", 10, 0, received) for received in (30, 79, 80)]
    harness.deliver(*late_events)
    assert read_firings()[2:] == [(at(40), "LATE", 17), (at(80), "LATE", 27)]
    assert harness.carried_rows("team_firings") == 0


def test_timers_at_window_boundaries(spark, tmp_path):
    events = [
        *(make_event("u", "edge", 1, 0, received) for received in (0, 5, 15, 20)),
        make_event("u", "late", 2, 19, received=75),
        make_event("u", "ahead", 4, 45, received=0),
    ]
    firings_df = triggered_team_totals(spark, write_events(tmp_path, events))
    assert collect_sorted_rows(firings_df.drop("window_start")) == [
        ("ahead", 0, "EARLY", at(5), 4),
        ("ahead", 1, "ON_TIME", at(60), 4),
        ("edge", 0, "EARLY", at(5), 1),
        ("edge", 1, "EARLY", at(10), 2),
        ("edge", 2, "ON_TIME", at(20), 3),
        ("edge", 3, "LATE", at(30), 4),
        ("late", 0, "LATE", at(80), 2),
    ]


def simulate_firings(events: list[tuple], timing: WindowTiming) -> list[tuple]:
    """Simulate trigger firings one (team, event time, arrival time, score) row at a time."""
    windows = defaultdict(list)
    for team, event_time, arrival, score in events:
        windows[team, event_time - (event_time - EPOCH) % timing.size].append(
            (arrival, score)
        )
    firings = []
    for (team, start), arrivals in windows.items():
        end = start + timing.size
        timers, pending_timer = {}, None
        for arrival, _ in sorted(arrivals):
            if arrival >= end + timing.lateness or (
                pending_timer and arrival < pending_timer
            ):
                continue
            if arrival < end:
                pending_timer = min(arrival + timing.early_delay, end)
                timers.update({pending_timer: "EARLY", end: "ON_TIME"})
            else:
                pending_timer = min(arrival + timing.late_delay, end + timing.lateness)
                timers[pending_timer] = "LATE"
        for pane_index, fired_at in enumerate(sorted(timers)):
            total = sum(score for arrival, score in arrivals if arrival < fired_at)
            firings.append((team, start, pane_index, timers[fired_at], fired_at, total))
    return sorted(firings)


def test_short_window_firings_match_reference_simulation(spark, odd_tables):
    sql = "SELECT team_name, event_time, received_at, score FROM complete_events"
    expected = simulate_firings(query_duckdb(odd_tables, sql), SHORT_WINDOWS)
    assert collect_sorted_rows(triggered_team_totals(spark, odd_tables)) == expected


def test_team_table_records_every_firing_in_local_time(spark, odd_tables):
    def format_local_time(timestamp):
        return f"{timestamp.astimezone(ZoneInfo('America/Los_Angeles')):%Y-%m-%d %H:%M:%S.%f}"[
            :-3
        ]

    sql = "SELECT team, event_time, publish_time, score FROM message_events"
    firings = simulate_firings(query_duckdb(odd_tables, sql), WindowTiming())
    started_at = datetime.now(timezone.utc)
    result_df = windowed_table_append(spark, odd_tables)
    assert collect_sorted_rows(result_df.drop("processing_time")) == sorted(
        (team, total, format_local_time(start), timing, start, pane_index, fired_at)
        for team, start, pane_index, timing, fired_at, total in firings
    )
    assert collect_sorted_rows(result_df, "processing_time")[0] >= (
        format_local_time(started_at - HOUR),
    )


def test_late_event_uses_current_clock_as_arrival_time(feed):
    harness = feed(GAME_EVENTS, firing_logs.start_user_firings)
    harness.deliver(make_event("x", "t", 12, 0), clock=at(800))
    harness.deliver(make_event("x", "t", 3, 2), clock=at(900))
    assert collect_sorted_rows(harness.output.read("user_firings")) == [
        ("x", at(10), 12),
        ("x", at(810), 15),
    ]


def test_team_table_keeps_ambiguous_dst_hours_separate(spark, tmp_path):
    events = [make_event("u", "t", 1, 8 * 60 + 58), make_event("u", "t", 2, 9 * 60)]
    data_dir = write_table(
        tmp_path,
        GAME_MESSAGES,
        [event_to_message(*indexed_event) for indexed_event in enumerate(events)],
    )
    ambiguous_hour = "2024-11-03 01:00:00.000"
    assert collect_sorted_rows(
        windowed_table_append(spark, data_dir).drop("processing_time")
    ) == [
        ("t", 1, ambiguous_hour, "ON_TIME", at(8 * 60), 0, at(9 * 60)),
        ("t", 2, ambiguous_hour, "EARLY", at(9 * 60), 0, at(9 * 60 + 5)),
        ("t", 2, ambiguous_hour, "ON_TIME", at(9 * 60), 1, at(10 * 60)),
    ]


def test_user_table_appends_one_cumulative_total_ten_minutes_after_new_data(feed):
    harness = feed(GAME_MESSAGES, leaderboard.start_leaderboard, prefix="board")
    harness.deliver(
        make_event("x", "t", 15, 0), make_event("y", "t", 7, 2), clock=at(780)
    )
    harness.deliver(make_event("y", "t", -1, 7, received=781))
    harness.deliver(make_event("y", "t", -4, 7, received=790), clock=at(791))
    firings_df = harness.output.read("board_user")
    assert collect_sorted_rows(firings_df, "user", "total_score") == [
        ("x", 15),
        ("y", 2),
        ("y", 7),
    ]
    latest_df = leaderboard.latest_user_totals(harness.output, "board_user")
    assert collect_sorted_rows(latest_df) == [("x", 15), ("y", 2)]


def test_processing_time_timers_fire_while_stream_is_idle(feed):
    harness = feed(GAME_MESSAGES, firing_logs.start_wall_clock_scores)
    timing = WindowTiming(early_delay=SECOND, late_delay=SECOND)
    periodic_output = replace(harness.output, every=SECOND / 4)
    queries = firing_logs.start_wall_clock_scores(
        harness.source, periodic_output, timing, recheck=SECOND
    )

    def wait_for_firing(index: int) -> tuple:
        deadline = time.monotonic() + 90
        while time.monotonic() < deadline and not queries[0].awaitTermination(0.5):
            rows = collect_sorted_rows(
                periodic_output.read("team_refreshes"),
                "pane_index",
                "timing",
                "total_score",
            )
            if len(rows) > index:
                return rows[index][1:]
        raise AssertionError("no timer fired")

    try:
        harness.put(
            harness.rows_for(
                make_event("u", "t", 2**31 - 1, 1), make_event("u", "t", 1, 2)
            )
        )
        assert wait_for_firing(0) == ("EARLY", 2**31)
        harness.put(
            harness.rows_for(make_event("u", "long gone", 1, -600, received=60))
        )
        assert wait_for_firing(1) == ("ON_TIME", 2**31)
        harness.put(harness.rows_for(make_event("u", "t", 5, 3, received=70)))
        assert wait_for_firing(2) == ("LATE", 2**31 + 5)
    finally:
        for query in queries:
            query.stop()


def test_late_event_does_not_reopen_expired_wall_clock_window(feed):
    harness = feed(
        GAME_MESSAGES, firing_logs.start_wall_clock_scores, timing=SHORT_WINDOWS
    )
    harness.deliver(clock=at(80))
    (query,) = harness.deliver(make_event("u", "t", 5, 1))
    assert (
        collect_sorted_rows(harness.output.read("team_refreshes")),
        count_state_rows(query),
    ) == ([], 0)
    assert collect_sorted_rows(
        harness.output.read("team_refreshes_too_late"), "score"
    ) == [(5,)]


def test_wall_clock_windows_share_state_rows_but_keep_separate_totals(feed):
    harness = feed(GAME_MESSAGES, firing_logs.start_wall_clock_scores)
    scores = {f"team{number}": number for number in range(3000)}
    (query,) = harness.deliver(
        *(make_event("u", team, score, 1) for team, score in scores.items())
    )
    assert 0 < count_state_rows(query) < len(scores) / 2
    (query,) = harness.deliver(
        make_event("u", "team7", 5, 2, received=70), clock=at(600)
    )
    firings = collect_sorted_rows(
        harness.output.read("team_refreshes"),
        "team",
        "pane_index",
        "timing",
        "total_score",
    )
    on_time = [(team, 0, "ON_TIME", score) for team, score in scores.items()]
    assert (firings, count_state_rows(query)) == (
        sorted([*on_time, ("team7", 1, "LATE", 12)]),
        0,
    )


@pytest.mark.parametrize("batch_bytes", [10_000, 10**9])
def test_final_wall_clock_totals_match_leaderboard(spark, odd_tables, batch_bytes):
    with settings(spark, {BATCH_BYTES_KEY: batch_bytes}):
        firings_df = firing_logs.wall_clock_team_scores(spark, odd_tables).drop(
            "fired_at"
        )
    final_panes = {
        (team, start): (total, timing)
        for team, start, _, timing, total in collect_sorted_rows(firings_df)
    }
    leaderboard_rows = collect_sorted_rows(
        leaderboard.leaderboard_job(spark, odd_tables).where("board = 'team'")
    )
    assert final_panes == {
        (team, start): (total, timing)
        for _, team, start, total, timing in leaderboard_rows
    }


def test_game_stats_are_emitted_only_after_windows_close(feed):
    harness = feed(GAME_MESSAGES, game_stats.start_game_stats)

    def read_stats():
        return collect_sorted_rows(
            game_stats.read_game_stats(harness.output).drop("kind")
        )

    human_events = [
        make_event(f"u{s}", "red" if s < 5 else "blue", s, 1) for s in (3, 4, 5, 6)
    ]
    harness.deliver(*human_events, make_event("robot", "red", 60, 20), clock=at(28))
    assert read_stats() == []
    harness.deliver(
        make_event("robot", "blue", 40, 24, received=28),
        make_event("robot", "red", 2, 61),
    )
    assert read_stats() == [
        (at(0), None, None, 5.8),
        (at(0), "blue", 11, None),
        (at(0), "red", 7, None),
    ]
    flagged_df = harness.output.read("game_stats_flagged")
    assert collect_sorted_rows(flagged_df) == [(at(0), "robot", 100, 23.6)]


def test_every_message_is_either_parsed_or_rejected(spark, odd_tables, caplog):
    output = replay(spark, GAME_MESSAGES, odd_tables, messages.start_message_ingest)
    events, rejects = (
        collect_sorted_rows(output.read(name), "message_id")
        for name in ("events", "rejects")
    )
    assert sorted(events + rejects) == collect_sorted_rows(
        GAME_MESSAGES.read(spark, odd_tables), "message_id"
    )
    assert f"{len(rejects)} malformed messages" in caplog.text


def test_milestones_reset_per_window_and_evict_state(feed):
    harness = feed(GAME_EVENTS, milestones.start_windowed_milestones)
    harness.deliver(
        *(make_event("u", "red", 50, minute) for minute in (1, 2, 3)),
        make_event("u", "red", 60, 6),
    )
    assert harness.carried_rows("window_milestones") == 1
    harness.deliver(
        make_event("u", "red", 60, 7),
        make_event("u", "red", 99, 4, received=8),
        clock=at(10),
    )
    milestones_df = harness.output.read("window_milestones")
    assert collect_sorted_rows(milestones_df, "window_start", "total_score") == [
        (at(0), 100),
        (at(5), 120),
    ]
    assert harness.carried_rows("window_milestones") == 0


def test_future_event_time_does_not_expire_windows(feed):
    harness = feed(GAME_EVENTS, serving.start_hourly_totals)
    harness.deliver(
        make_event("u", "t", 1, 0), make_event("u", "t", 50, 6000, received=1)
    )
    (query,) = harness.deliver(
        *(make_event("u", "t", 2, 5, received) for received in (179, 180))
    )
    table = serving.hourly_totals_table(harness.output)
    assert collect_sorted_rows(table.read()) == [
        ("t", at(0), 3, 2, 1),
        ("t", at(6000), 50, 1, 0),
    ]
    assert collect_sorted_rows(
        harness.output.read("dropped_events"), "received_at"
    ) == [(at(180),)]
    assert count_state_rows(query) == 1


def test_user_without_new_events_can_enter_top_n(feed):
    harness = feed(GAME_EVENTS, serving.start_top_users, count=2)
    rankings = []
    for scores in ({"a": 9, "b": 8, "c": 7}, {"d": 8, "b": 2}, {"a": -9, "b": -9}):
        harness.deliver(
            *(make_event(user, "t", score, 0) for user, score in scores.items())
        )
        rankings.append(
            collect_sorted_rows(serving.top_users_table(harness.output).read())
        )
    assert rankings == [
        [(1, "a", 9), (2, "b", 8)],
        [(1, "b", 10), (2, "a", 9)],
        [(1, "d", 8), (2, "c", 7)],
    ]


def test_events_are_blocked_once_user_is_labeled_as_robot(feed):
    label_rows = [("robot", True, at(0)), ("unsure", None, at(0))]

    def load_labels(session):
        labels_df = session.createDataFrame(label_rows, USER_LABELS.schema)
        label_rows.append(("new", True, at(1)))
        return labels_df

    harness = feed(GAME_EVENTS, serving.start_banned_user_filter, labels=load_labels)
    harness.deliver(
        make_event("robot", "t", 90, 0),
        make_event("unsure", "t", 1, 0),
        make_event("new", "t", 2, 0),
    )
    assert collect_sorted_rows(serving.fair_totals_table(harness.output).read()) == [
        ("t", 3, 2, 1)
    ]
    assert collect_sorted_rows(harness.output.read("blocked_events"), "user_name") == [
        ("robot",)
    ]
    harness.deliver(make_event("new", "t", 2, 1))
    assert collect_sorted_rows(serving.fair_totals_table(harness.output).read()) == [
        ("t", 3, 2, 2)
    ]


def test_late_event_can_retract_published_total(feed):
    harness = feed(GAME_EVENTS, corrections.start_corrected_totals)
    table = corrections.corrected_totals_table(harness.output)
    harness.deliver(*(make_event(user, "red", 5, 1) for user in "abc"))
    assert collect_sorted_rows(table.read()) == []
    harness.deliver(make_event("robot", "blue", 5, 2, received=60))
    assert collect_sorted_rows(table.read()) == [
        (at(0), "blue", None, 5),
        (at(0), "red", 15, 15),
    ]
    harness.deliver(make_event("robot", "blue", 500, 3, received=70), clock=at(180))
    assert collect_sorted_rows(table.read()) == [(at(0), "red", 15, 15)]
    assert harness.carried_rows("corrected_totals") == 0


def test_idle_alert_fires_without_new_events_from_idle_team(feed):
    harness = feed(GAME_EVENTS, closing_windows.start_idle_alerts)
    harness.deliver(
        make_event("u", "quiet", 3, 0),
        make_event("u", "quiet", 4, 19),
        make_event("u", "other", 1, 38),
    )
    assert collect_sorted_rows(harness.output.read("idle_alerts")) == []
    (query,) = harness.deliver(make_event("u", "other", 1, 39))
    assert collect_sorted_rows(harness.output.read("idle_alerts")) == [
        ("quiet", at(39), at(0), 2, 7)
    ]
    assert count_state_rows(query) == 1


def test_windows_close_with_no_data_batches_disabled_and_conf_is_preserved(
    spark, tmp_path
):
    data_dir = write_events(tmp_path, [make_event("u", "t", 1, 0)])
    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        original_conf = dict(spark.conf.getAll)
        assert closing_windows.team_idle_alerts(spark, data_dir).count() == 1
        assert dict(spark.conf.getAll) == original_conf


def test_redelivered_message_is_deduplicated_after_restart(feed):
    harness = feed(GAME_MESSAGES, closing_windows.start_deduplicated_scores)
    first_batch = harness.rows_for(
        make_event("u", "t", 5, 1), make_event("u", "t", 5, 1)
    )
    for rows, clock in (
        (first_batch, at(100)),
        (first_batch[:1], at(180)),
        (first_batch[:1], None),
    ):
        harness.put(rows)
        harness.run(clock)
    assert collect_sorted_rows(harness.output.read("deduplicated_scores")) == [
        (at(0), "t", 2, 10)
    ]


def test_word_count_file_is_written_when_window_closes(feed):
    harness = feed(TEXT_MESSAGES, live_words.start_streaming_word_count)
    harness.put(
        [
            (1, at(0), b"b a\nb", None),
            (2, at(5, -1), b"b", None),
            (3, at(5), b"c", None),
        ]
    )
    harness.run()
    (part_file,) = Path(harness.output.path("word_counts")).glob("window=*/part-*")
    assert part_file.parent.name == "window=20241103T000000Z-20241103T000500Z"
    assert sorted(part_file.read_text().splitlines()) == ["a: 1", "b: 3"]
