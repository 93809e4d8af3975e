"""Test reports on small datasets against manually calculated results."""

from __future__ import annotations

import pytest

from streamtally.plans.broker import offsets
from streamtally.plans.live.tuning import device_clock_faults
from streamtally.plans.players.sessions import concurrent_sessions, session_gap_sweep
from streamtally.plans.robots.rule import repeat_outliers
from streamtally.plans.standings.summaries import resent_event_impact
from streamtally.sources.tables import KAFKA_RECORDS, OFFSET_COMMITS
from tests.rows import at, make_event, collect_sorted_rows, write_events, write_table


def make_user_events(**minutes_by_user) -> list[tuple]:
    return [
        make_event(user, "t", 1, m)
        for user, minutes in minutes_by_user.items()
        for m in minutes
    ]


def test_concurrent_sessions(spark, tmp_path):
    # Sessions in minutes: a: 0-9, b: 8-13, c: 9-14, d: 55-60, e: 58-63. a and c are adjacent, not overlapping.
    data_dir = write_events(
        tmp_path, make_user_events(a=[0, 4], b=[8], c=[9], d=[55], e=[58])
    )
    assert collect_sorted_rows(concurrent_sessions(spark, data_dir)) == [
        (at(0), 5, 2),
        (at(60), 1, 1),
    ]


def test_session_gap_sweep(spark, tmp_path):
    data_dir = write_events(tmp_path, make_user_events(a=[0, 3, 8, 40], b=[0, 0]))
    assert collect_sorted_rows(session_gap_sweep(spark, data_dir)) == [
        (1, 5, 4, 1.0, 1),
        (5, 4, 2, (8 + 5 + 5 + 5) / 4, 8),
        (15, 3, 1, (23 + 15 + 15) / 3, 23),
        (30, 3, 1, (38 + 30 + 30) / 3, 38),
        (60, 2, 0, (100 + 60) / 2, 100),
    ]


def test_repeat_outliers(spark, tmp_path):
    human_events = [
        make_event(user, "t", 1, 60 * hour) for user in "abcd" for hour in range(6)
    ]
    bot_activity = {0: ("red", 90), 1: ("blue", 90), 3: ("red", 90), 4: ("green", 1)}
    bot_events = [
        make_event("robot", *team_and_score, 60 * hour)
        for hour, team_and_score in bot_activity.items()
    ]
    data_dir = write_events(
        tmp_path, [*human_events, *bot_events, make_event("lucky", "t", 90, 300)]
    )
    assert collect_sorted_rows(repeat_outliers(spark, data_dir)) == [
        ("robot", 3, 4, 2, 2)
    ]


def test_device_clock_faults(spark, tmp_path):
    month_minutes = 30 * 24 * 60
    minutes_by_user = {
        "fine": [1, -month_minutes],
        "ahead": [0, 1.5, 10],
        "reset": [-month_minutes - 1],
    }
    events = [
        make_event(user, "t", 1, m, received=0)
        for user, minutes in minutes_by_user.items()
        for m in minutes
    ]
    assert collect_sorted_rows(
        device_clock_faults(spark, write_events(tmp_path, events))
    ) == [
        ("ahead", 3, 2, 600, 0),
        ("reset", 1, 0, None, 1),
    ]


def test_resent_event_impact(spark, tmp_path):
    duplicate_events = [
        make_event("a", "red", 5, 0, received) for received in (0, 1, 2)
    ]
    unique_events = [
        make_event("b", "red", 5, 0),
        make_event("a", "red", 5, 1),
        make_event("a", "blue", 5, 0),
    ]
    data_dir = write_events(tmp_path, duplicate_events + unique_events)
    assert collect_sorted_rows(resent_event_impact(spark, data_dir)) == [
        ("blue", 0, 5, 5),
        ("red", 2, 25, 15),
    ]


@pytest.fixture
def broker_tables(tmp_path) -> str:
    records = [
        (0, 3, 5, b"x"),
        (0, 4, 2, None),
        (0, 7, 5, b"x"),
        (0, 9, 2, b""),
        (1, 0, 8, b"y"),
    ]
    commits = [
        ("tap", 0, 10),
        ("tap", 0, 5),
        ("tap", 0, 5),
        ("all", 0, 10),
        ("all", 1, 1),
    ]
    write_table(
        tmp_path, KAFKA_RECORDS, [("c", p, o, at(m), None, v) for p, o, m, v in records]
    )
    commit_rows = [
        (n, group, "c", *position, at(n))
        for n, (group, *position) in enumerate(commits)
    ]
    return write_table(tmp_path, OFFSET_COMMITS, commit_rows)


def test_consumer_lag(spark, broker_tables):
    assert collect_sorted_rows(offsets.kafka_consumer_lag(spark, broker_tables)) == [
        ("all", "c", 0, 10, 9, 0, None),
        ("all", "c", 1, 1, 0, 0, None),
        ("tap", "c", 0, 5, 9, 2, at(2)),
        ("tap", "c", 1, None, 0, 1, at(8)),
    ]


def test_partition_audit(spark, broker_tables):
    assert collect_sorted_rows(offsets.kafka_partition_audit(spark, broker_tables)) == [
        ("c", 0, 4, 3, 9, 2, 1, 2),
        ("c", 1, 1, 0, 0, 0, 0, 0),
    ]


def test_commit_rewinds(spark, broker_tables):
    rewinds_df = offsets.kafka_commit_rewinds(spark, broker_tables)
    assert collect_sorted_rows(rewinds_df) == [(1, "tap", "c", 0, 5, at(1), 5)]
