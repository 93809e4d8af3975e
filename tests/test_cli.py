"""Tests for the CLI, run in-process with the shared test SparkSession."""

from __future__ import annotations

import inspect
import json

import pytest

from streamtally.cli import batch, live, main
from streamtally.cli.options import OPTIONS
from streamtally.sinks.tables import read_table
from streamtally.sources.tables import GAME_EVENTS, GAME_MESSAGES
from streamtally.streaming.firings import WindowTiming
from tests.rows import (
    event_to_message,
    at,
    make_event,
    collect_sorted_rows,
    write_events,
    write_table,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> None:
    main(command.split())


def test_every_option_maps_to_a_parameter():
    jobs = [(job, options, set()) for job, options in batch.FILE_JOBS.values()]
    jobs += [(job, options, set()) for job, _, options in batch.TABLE_JOBS.values()]
    jobs += [
        (job, options, {"output"}) for job, _, options in batch.MODEL_JOBS.values()
    ]
    jobs += [(job, options, set()) for job, options in batch.REPORT_JOBS.values()]
    for group in live.STREAMING_JOBS.values():
        jobs += [
            (job, options, set(vars(live.SourceOptions())))
            for job, options in group.values()
        ]
    for job, options, known_params in jobs:
        known_params |= set(inspect.signature(job).parameters)
        known_params |= set(vars(WindowTiming())) if "timing" in known_params else set()
        for flag in (token.strip("[]") for token in options.split()):
            assert (
                OPTIONS[flag].get("dest", flag[2:].replace("-", "_")) in known_params
            ), (job, flag)


def test_file_job_prints_metrics(tmp_path, capsys):
    (tmp_path / "log.csv").write_text("u,t,5,1730592000000\nmade-up junk\n")
    run(
        f"hourly-team-scores --input {tmp_path}/*.csv --output {tmp_path}/out --window 20"
    )
    assert json.loads(capsys.readouterr().out) == {"lines": 2, "parse_errors": 1}
    assert (tmp_path / "out" / "window=20241103T000000Z-20241103T002000Z").is_dir()


def test_command_fails_on_count_mismatch(tmp_path):
    (tmp_path / "in.txt").write_text("stomach stomachs Flourish Flourish")
    run(f"filtered-word-count --input {tmp_path} --expect Flourish=2 stomach=1")
    with pytest.raises(SystemExit, match="differ"):
        run(f"filtered-word-count --input {tmp_path} --expect Flourish=2")


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    run("list")
    assert "sum_per_key: Each team's all-time score." in capsys.readouterr().out
    data_dir = write_events(tmp_path, [make_event("u", "t", 3, 0)])
    run(f"query sum_per_key --data {data_dir} --output {tmp_path}/out")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [("t", 3)]


def test_load_skips_incomplete_events(spark, tmp_path):
    data_dir = write_events(
        tmp_path, [make_event("u", "t", 3, 0), make_event(None, "t", 9, 0)]
    )
    run(f"daily-totals --input {GAME_EVENTS.path(data_dir)} --output {tmp_path}/out")
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/out"), "total_score") == [
        (3,)
    ]


def test_streaming_job_applies_window_and_lateness_options(spark, tmp_path):
    events = [
        make_event("u", "t", 1, 18),
        make_event("u", "t", 2, 0, received=21),
        make_event("u", "t", 4, 0, 22),
    ]
    data_dir = write_table(
        tmp_path, GAME_MESSAGES, [event_to_message(*pair) for pair in enumerate(events)]
    )
    run(
        f"leaderboard --replay {data_dir} --output {tmp_path}/out --prefix b --window 20 --lateness 2"
    )
    leaderboard_df = read_table(spark, f"{tmp_path}/out/b_team")
    assert collect_sorted_rows(
        leaderboard_df, "window_start_utc", "total_score", "timing"
    ) == [
        (at(0), 1, "ON_TIME"),
        (at(0), 3, "LATE"),
    ]


def test_kafka_tap_requires_broker_settings(spark, odd_tables, tmp_path):
    command = (
        f"kafka-tap --replay {odd_tables} --output {tmp_path} --topic Chat --group g"
    )
    with pytest.raises(SystemExit):
        run(command)
    run(f"{command} --servers broker:9092 --offset-reset earliest")
    assert read_table(spark, f"{tmp_path}/records").count() == 241


def test_streaming_job_requires_source(tmp_path):
    with pytest.raises(SystemExit, match="give a source"):
        run(f"game-stats --output {tmp_path}")


def test_training_job_saves_model(spark, tmp_path):
    events = [
        make_event(f"u{n}", "t", 1, 10 * session)
        for n in range(1, 7)
        for session in range(n)
    ]
    events_path = GAME_EVENTS.path(write_events(tmp_path, events))
    run(
        f"segment-players --input {events_path} --model {tmp_path}/model --output {tmp_path}/out"
    )
    assert (tmp_path / "model" / "stages").is_dir()
    assert (
        spark.read.parquet(f"{tmp_path}/out").select("segment").distinct().count() == 4
    )


def test_missing_program_error_includes_program_name(tmp_path):
    with pytest.raises(SystemExit, match="no program .*absent.sh"):
        run(f"external-chain --row k=v --output {tmp_path} --programs absent.sh")


def test_external_chain_accepts_literal_rows(tmp_path, capsys):
    run(
        f"external-chain --row key=a=b --output {tmp_path} --concurrency 2 --timeout 30"
    )
    assert "a=b" in capsys.readouterr().out
