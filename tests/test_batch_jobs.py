"""Tests for batch job output, metrics and reruns."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from streamtally.functions.times import to_epoch_millis
from streamtally.operators.bags import BagMismatchError
from streamtally.operators.words import with_random_times
from streamtally.plans.loads.days import LoadChangedError
from streamtally.plans.loads.session_table import run_merge_sessions
from streamtally.plans.loads.team_totals import (
    restated_totals_table,
    run_daily_totals,
    run_restatement,
)
from streamtally.plans.loads.user_totals import run_merge_user_scores
from streamtally.plans.logs import backfills, ingest, reconcile, scores
from streamtally.plans.text import word_counts
from streamtally.sinks.tables import KeyedTable, read_table
from streamtally.sources.tables import GAME_EVENTS, GAME_LOG_LINES
from streamtally.sources.text_files import read_lines
from tests.rows import at, make_event, collect_sorted_rows, settings, write_table

DAY = 24 * 60


def write_text_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path)


def log_line(user: str, team: str, score: int, minute: float) -> str:
    return f"{user},{team},{score},{to_epoch_millis(at(minute))},unused"


def read_output_lines(folder: Path) -> list[str]:
    return sorted(
        line
        for part in folder.rglob("part-*")
        for line in part.read_text().splitlines()
    )


def create_events_df(spark, *events: tuple):
    return spark.createDataFrame(
        [(n, *event) for n, event in enumerate(events)], GAME_EVENTS.schema
    )


def test_word_count_writes_counts_and_reports_input_metrics(spark, tmp_path):
    write_text_file(tmp_path / "in" / "1.txt", "a b", "a", "a c d")
    write_text_file(tmp_path / "in" / "2.txt", "a c", "", "d a")
    write_text_file(tmp_path / "in" / "other.log", "unread")
    metrics = word_counts.run_word_count(
        spark, f"{tmp_path}/in/*.txt", f"{tmp_path}/out"
    )
    assert read_output_lines(tmp_path / "out") == ["a: 5", "b: 1", "c: 2", "d: 2"]
    assert metrics == {
        "line_count": 6,
        "blank_lines": 1,
        "total_length": 15,
        "min_length": 0,
        "max_length": 5,
        "mean_length": 2.5,
    }


def test_filtered_word_count_validates_against_expected_rows(spark, tmp_path):
    source = write_text_file(tmp_path / "in.txt", "y p X q X r X Xy")

    def run(**counts):
        expected = spark.createDataFrame(
            list(counts.items()), "word string, word_count bigint"
        )
        return word_counts.run_filtered_word_count(spark, source, "X|y", expected)

    assert collect_sorted_rows(run(X=3, y=1)) == [("X", 3, 2, 4), ("y", 1, 2, 4)]
    with pytest.raises(BagMismatchError):
        run(X=3, y=2)


def test_random_timestamps_are_per_line_and_spread_duplicates_across_windows(
    spark, tmp_path
):
    source = write_text_file(tmp_path / "in.txt", *["left right"] * 3000)
    word_counts.run_windowed_word_count(
        spark, source, f"{tmp_path}/out", start=at(0), shards=1
    )
    window_counts = []
    for window_dir in (tmp_path / "out").glob("window=*"):
        left_count, right_count = (
            int(line.split(": ")[1]) for line in read_output_lines(window_dir)
        )
        assert left_count == right_count and 400 < left_count < 600
        window_counts.append(left_count)
    assert (len(window_counts), sum(window_counts)) == (6, 3000)


def test_random_timestamps_are_stable_across_reads(spark, tmp_path):
    lines = read_lines(
        spark, write_text_file(tmp_path / "in.txt", *map(str, range(50)))
    )
    timestamped_df = with_random_times(lines, at(0), at(60))
    assert collect_sorted_rows(timestamped_df) == collect_sorted_rows(
        timestamped_df.where("line_text != ''")
    )


def test_user_scores_log_and_count_malformed_lines(spark, tmp_path, caplog):
    # The last two lines of the file are deliberately malformed.
    lines = [
        log_line("u1", "t", 12, 0),
        log_line("u1", "s", 11, 9),
        log_line("", "t", -3, 0),
    ]
    source = write_text_file(tmp_path / "log.csv", *lines, "u1,t", "u1,t,5,noon")
    with caplog.at_level(logging.WARNING):
        metrics = scores.run_user_scores(spark, source, f"{tmp_path}/out")
    assert metrics == {"lines": 5, "parse_errors": 2}
    assert read_output_lines(tmp_path / "out") == [
        "total_score: -3, user: ",
        "total_score: 23, user: u1",
    ]
    assert "too_few_fields" in caplog.text and "u1,t,5,noon" in caplog.text


def test_rejects_include_source_file_and_line_number(spark, tmp_path):
    # Every 97th line is deliberately malformed.
    lines = [
        "u,t,1,0" if line_number % 97 else f" junk {line_number}"
        for line_number in range(1, 1001)
    ]
    files = [
        write_text_file(tmp_path / "logs" / name, *lines) for name in ("a.csv", "b.csv")
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        metrics = scores.run_user_scores(
            spark, f"{tmp_path}/logs", f"{tmp_path}/out", rejects=f"{tmp_path}/rejects"
        )
    assert metrics == {"lines": 2000, "parse_errors": 20}
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/rejects")) == [
        (f"file:{file}", line_number, "too_few_fields", f" junk {line_number}")
        for file in files
        for line_number in range(97, 1001, 97)
    ]


def test_leading_bom_in_user_name_is_preserved(spark, tmp_path):
    data_dir = write_table(
        tmp_path, GAME_LOG_LINES, [(n, "log", "\ufeffu,t,1,0") for n in range(3)]
    )
    assert collect_sorted_rows(
        scores.user_scores(spark, data_dir), "user", "total_score"
    ) == [("\ufeffu", 3)]


def test_parse_errors_are_counted_when_all_lines_are_malformed(spark, tmp_path):
    source = write_text_file(tmp_path / "log.csv", "made-up", "junk")
    assert scores.run_user_scores(spark, source, f"{tmp_path}/out")["parse_errors"] == 2


def test_hourly_scores_exclude_both_bounds_and_separate_repeated_dst_hours(
    spark, tmp_path
):
    scores_by_minute = {470: 100, 480: 1, 539: 2, 540: 4, 610: 100}
    lines = (
        log_line("u", "t", score, minute) for minute, score in scores_by_minute.items()
    )
    source = write_text_file(tmp_path / "log.csv", *lines)
    scores.run_hourly_team_scores(
        spark,
        source,
        f"{tmp_path}/out",
        start="2024-11-03-00-50",
        stop="2024-11-03-02-10",
    )
    assert read_output_lines(tmp_path / "out") == [
        "window_start: 2024-11-03 01:00:00.000, total_score: 3, team: t",
        "window_start: 2024-11-03 01:00:00.000, total_score: 4, team: t",
    ]


def test_ingest_routes_each_line_to_events_or_quarantine(spark, odd_tables, tmp_path):
    lines = GAME_LOG_LINES.read(spark, odd_tables)
    metrics_per_run = [
        ingest.run_ingest_events(lines, str(tmp_path), load=1) for _ in range(2)
    ]
    events, quarantined = (
        collect_sorted_rows(read_table(spark, f"{tmp_path}/{name}"), "line_id")
        for name in ("events", "quarantine")
    )
    assert sorted(events + quarantined) == collect_sorted_rows(lines, "line_id")
    assert metrics_per_run == [{"parse_errors": len(quarantined)}] * 2


def test_ingest_reads_each_line_once(spark, odd_tables, tmp_path):
    lines = GAME_LOG_LINES.read(spark, odd_tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    ingest.run_ingest_events(
        lines.mapInArrow(count_rows, lines.schema), str(tmp_path), load=1
    )
    assert rows_read.value == lines.count()


def test_backfill_overwrites_only_recomputed_hours(spark, tmp_path):
    human_lines = [
        log_line(f"u{s}", "red" if s < 5 else "blue", s, 1) for s in (3, 4, 5, 6)
    ]
    first_load = [
        *human_lines,
        log_line("robot", "green", 1, 2),
        log_line("robot", "red", 2, 61),
    ]
    second_load = [
        *human_lines,
        log_line("robot", "green", 60, 2),
        log_line("robot", "blue", 40, 3),
    ]
    output = f"{tmp_path}/table"
    backfills.run_clean_team_scores(
        spark, write_text_file(tmp_path / "1.csv", *first_load), output
    )
    metrics = backfills.run_clean_team_scores(
        spark, write_text_file(tmp_path / "2.csv", *second_load), output
    )
    assert metrics == {"lines": 6, "parse_errors": 0, "flagged_users": 1}
    assert collect_sorted_rows(backfills.clean_scores_table(spark, output).read()) == [
        (at(0), "blue", 11),
        (at(0), "red", 7),
        (at(60), "red", 2),
    ]


def test_backfill_deletes_stale_window_when_session_is_extended(spark, tmp_path):
    output = f"{tmp_path}/table"
    for index, minutes in enumerate([(24, 200), (24, 28)]):
        lines = (log_line("u", "t", 1, minute) for minute in minutes)
        source = write_text_file(tmp_path / f"{index}.csv", *lines)
        backfills.run_mean_session_length(spark, source, output)
    table = backfills.session_length_table(spark, output)
    assert collect_sorted_rows(table.read()) == [(at(30), 1, 9.0), (at(180), 1, 5.0)]


def test_strict_reconciliation_fails_on_any_difference(spark, odd_tables, empty_tables):
    reconcile.bag_diff(spark, empty_tables, strict=True)
    with pytest.raises(BagMismatchError):
        reconcile.bag_diff(spark, odd_tables, strict=True)


def test_each_day_is_appended_once(spark, tmp_path):
    events = [
        make_event("u", "t", 1, 0),
        make_event("u", "t", 2, 5),
        make_event("u", "t", 4, 0, received=DAY),
    ]
    run_daily_totals(create_events_df(spark, *events[:2]), str(tmp_path))
    table = run_daily_totals(create_events_df(spark, *events), str(tmp_path))
    assert table.commits() == [20241103, 20241104]
    assert collect_sorted_rows(table.read()) == [
        (date(2024, 11, 3), "t", 2, 3),
        (date(2024, 11, 4), "t", 1, 4),
    ]


@pytest.mark.parametrize("run", [run_daily_totals, run_restatement, run_merge_sessions])
def test_full_reload_of_partially_loaded_day_is_rejected(spark, tmp_path, run):
    events = [
        make_event("u", "t", 1, 0),
        make_event("u", "t", 100, 1),
        make_event("u", "t", 5, DAY),
    ]
    initial_rows = collect_sorted_rows(
        run(create_events_df(spark, events[0]), str(tmp_path)).read()
    )
    with pytest.raises(LoadChangedError, match="2024-11-03"):
        run(create_events_df(spark, *events), str(tmp_path))
    assert (
        collect_sorted_rows(
            run(create_events_df(spark, events[0]), str(tmp_path)).read()
        )
        == initial_rows
    )


def test_incomplete_day_can_be_deferred_to_later_run(spark, tmp_path):
    events = [
        make_event("u", "t", 1, DAY - 1),
        make_event("u", "t", 2, DAY),
        make_event("u", "t", 100, DAY + 1),
    ]
    run_daily_totals(
        create_events_df(spark, *events[:2]), str(tmp_path), before=date(2024, 11, 4)
    )
    table = run_daily_totals(create_events_df(spark, *events), str(tmp_path))
    assert collect_sorted_rows(table.read(), "total_score") == [(1,), (102,)]


def test_interrupted_restatement_completes_on_next_run(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    run_restatement(
        create_events_df(
            spark, make_event("u", "t", 1, 0), make_event("u", "t", 7, 60)
        ),
        folder,
    )
    late_df = create_events_df(spark, make_event("u", "t", 2, 5, received=2 * DAY))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(KeyedTable, "upsert", None)
        run_restatement(late_df, folder)
    for _ in range(2):
        changes = run_restatement(late_df, folder)
    assert collect_sorted_rows(changes.read(), "old_total", "new_total") == [
        (None, 1),
        (None, 7),
        (1, 3),
    ]
    totals = restated_totals_table(spark, folder)
    assert collect_sorted_rows(totals.read()) == [(at(0), "t", 3), (at(60), "t", 7)]
    with pytest.raises(ValueError, match="later day"):
        run_restatement(create_events_df(spark, make_event("u", "t", 1, DAY)), folder)


def test_late_event_merges_existing_sessions(spark, tmp_path):
    initial_df = create_events_df(
        spark, *(make_event("u", "t", 1, minute) for minute in (10, 18, 60))
    )
    late_df = create_events_df(
        spark,
        *(make_event("u", "t", 1, minute, received=DAY) for minute in (7, 14, 65)),
    )
    for batch_df in (initial_df, late_df, late_df):
        table = run_merge_sessions(batch_df, str(tmp_path))
    assert collect_sorted_rows(
        table.read(), "session_start", "session_end", "event_count"
    ) == [
        (at(7), at(23), 4),
        (at(60), at(65), 1),
        (at(65), at(70), 1),
    ]


def test_log_merge_is_idempotent_and_failed_load_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def run():
        return run_merge_user_scores(spark, f"{tmp_path}/logs", f"{tmp_path}/out")

    write_text_file(tmp_path / "logs" / "1.csv", "a,t,5,10", "b,t,1,20")
    table = run()
    write_text_file(tmp_path / "logs" / "1.csv", "a,t,5,10", "b,t,1,20")
    write_text_file(tmp_path / "logs" / "2.csv", "a,t,2,-3", "c,t,9,0", "made-up junk")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="not callable"):
        patch.setattr(KeyedTable, "upsert", None)
        run()
    assert collect_sorted_rows(table.read(), "user", "total_score") == [
        ("a", 5),
        ("b", 1),
    ]
    run()
    assert collect_sorted_rows(run().read()) == [
        ("a", 7, 2, -3, 10),
        ("b", 1, 1, 20, 20),
        ("c", 9, 1, 0, 0),
    ]
    loaded_files = collect_sorted_rows(
        read_table(spark, f"{tmp_path}/out/loaded_files")
    )
    assert Counter((Path(path).name, n) for path, n in loaded_files) == {
        ("1.csv", 2): 1,
        ("2.csv", 3): 1,
    }
