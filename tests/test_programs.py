"""Test external program calls: arguments, results, failures and resource cleanup."""

from __future__ import annotations

import os
import subprocess
import threading
import time
import tracemalloc
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from streamtally.operators import child_process, external
from streamtally.operators.child_process import MAX_LOG_BYTES, CallResult, call
from streamtally.operators.external import (
    ExternalProgram,
    ProgramFailedError,
    call_program,
    result_lines,
)
from streamtally.plans.programs.calls import (
    SAMPLE_PROGRAMS,
    external_failures,
    run_external_chain,
    run_program,
)
from streamtally.session import SHUFFLE_PARTITIONS_KEY
from streamtally.sources.tables import PROGRAM_INPUTS
from tests.rows import collect_sorted_rows, settings, write_table


def write_script(path: Path, body: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text(f"#!/bin/sh\n{body}\n")
    path.chmod(0o755)
    return str(path)


def test_literal_rows_pass_through_chain_unchanged(spark, tmp_path):
    rows = [(str(n), str(n)) for n in range(100)] + [("odd", "  $HOME; * `id` -e \\t ")]
    assert collect_sorted_rows(
        run_external_chain(spark, rows, str(tmp_path), concurrency=3)
    ) == sorted(rows)


def test_programs_with_same_file_name_do_not_collide(spark, tmp_path):
    for word in ("first", "second"):
        program = ExternalProgram(
            write_script(
                tmp_path / word / "run", f'echo noise; echo {word} "$2" > "$1"'
            )
        )
        calls_df = call_program(
            spark.range(1).selectExpr("'x' AS value"), program, ["value"]
        )
        assert collect_sorted_rows(result_lines(calls_df)) == [(1, f"{word} x")]


def test_numbers_and_nulls_are_passed_as_text(spark):
    input_df = spark.createDataFrame([(7,), (None,)], "number int")
    calls_df = call_program(
        input_df, ExternalProgram(f"{SAMPLE_PROGRAMS}/echo.sh"), ["number"]
    )
    assert collect_sorted_rows(result_lines(calls_df), "result_line") == [
        ("7",),
        ("null",),
    ]


def test_failures_are_classified_and_stored_with_their_logs(spark, tmp_path):
    values = ["fine", "!", "?", "~", "x" * 131_073]
    input_df = spark.createDataFrame(list(enumerate(values)), "id int, value string")
    program = ExternalProgram(f"{SAMPLE_PROGRAMS}/unreliable.sh", timedelta(seconds=2))
    successful_df = run_program(
        input_df, program, ["value"], str(tmp_path), result_lines
    )
    assert collect_sorted_rows(successful_df) == [(1, "fine")]
    failures_df = spark.read.parquet(f"{tmp_path}/failed_calls")
    assert collect_sorted_rows(
        failures_df, "id", "outcome", "exit_code", "error_log"
    ) == [
        (1, "nonzero_exit", 3, b"rejected\n"),
        (2, "no_result", 0, b"skipped\n"),
        (3, "timeout", None, b""),
        (4, "bad_argument", None, None),
    ]


def test_strict_mode_raises_with_log_in_error_message(spark, tmp_path):
    rows = [("key", "!")]
    with pytest.raises(ProgramFailedError, match="rejected"):
        run_external_chain(
            spark, rows, str(tmp_path), programs=["unreliable.sh"], strict=True
        )
    assert not (tmp_path / "step-1" / "results").exists()


def test_argument_limit_counts_all_arguments_in_utf16_code_units(tmp_path):
    program = write_script(tmp_path / "run", ': > "$1"')
    assert call(program, ["x" * 65_536] * 2, str(tmp_path), 5) == CallResult(
        "ok", 0, b""
    )
    assert call(program, ["x" * 131_071, "😀"], str(tmp_path), 5) == CallResult(
        "bad_argument"
    )


def test_timeout_kills_descendant_processes_and_removes_temp_files(tmp_path):
    scratch_dir = tmp_path / "scratch"
    scratch_dir.mkdir()
    program = write_script(
        tmp_path / "run", 'echo partial > "$1"; sleep 60 & echo $!; wait'
    )
    result = call(program, [], str(scratch_dir), timeout=0.5)
    assert result.outcome == "timeout" and not list(scratch_dir.iterdir())
    time.sleep(0.2)
    ps_command = ["ps", "-o", "stat=", "-p", str(int(result.output_log))]
    assert subprocess.run(ps_command, capture_output=True, text=True).stdout[:1] in (
        "",
        "Z",
    )


def test_call_does_not_wait_for_background_process(tmp_path):
    program = write_script(tmp_path / "run", 'echo done > "$1"; sleep 4 & exit 0')
    assert call(program, [], str(tmp_path), timeout=2) == CallResult("ok", 0, b"done\n")


def test_large_logs_are_truncated_with_bounded_memory(tmp_path):
    program = write_script(
        tmp_path / "run", "echo first; head -c 30000000 /dev/zero; echo last; exit 1"
    )
    tracemalloc.start()
    log = call(program, [], str(tmp_path), timeout=30).output_log
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        log.startswith(b"first")
        and b"bytes left out" in log
        and log.endswith(b"last\n")
    )
    assert peak_bytes < 4 * MAX_LOG_BYTES


def test_large_results_are_returned_with_their_input_rows(spark, tmp_path):
    program = ExternalProgram(
        write_script(tmp_path / "run", 'head -c "$2" /dev/zero > "$1"')
    )
    input_df = spark.range(2_000_000, 2_000_100).selectExpr("id AS size")
    calls_df = call_program(input_df, program, ["size"])
    assert calls_df.where("length(result) = size").count() == 100


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(external, "CALLS_PER_TASK", 10)
    calls_df = call_program(
        spark.range(995), ExternalProgram(f"{SAMPLE_PROGRAMS}/echo.sh"), ["id"]
    )
    assert calls_df.rdd.getNumPartitions() == 100


def test_small_partition_count_rounds_up_to_multiple_of_cores(spark, monkeypatch):
    monkeypatch.setattr(external, "CALLS_PER_TASK", 10)
    num_cores = min(2, spark.sparkContext.defaultParallelism)
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: num_cores}):
        input_df = spark.range(10 * num_cores + 1)
        calls_df = call_program(
            input_df, ExternalProgram(f"{SAMPLE_PROGRAMS}/echo.sh"), ["id"]
        )
        assert calls_df.rdd.getNumPartitions() == 2 * num_cores


def test_sequential_calls_spawn_one_process_each_from_calling_thread(
    tmp_path, monkeypatch
):
    threads = set()

    def record_thread_and_call(*args, **kwargs) -> CallResult:
        threads.add(threading.current_thread())
        return call(*args, **kwargs)

    monkeypatch.setattr(child_process, "call", record_thread_and_call)
    monkeypatch.setattr(
        child_process.SparkFiles, "getRootDirectory", lambda: str(tmp_path)
    )
    program = SimpleNamespace(value=b'#!/bin/sh\necho "$2" $$ > "$1"\n')
    batch = pa.record_batch(
        {"id": range(150), "_arguments": [[str(n % 7)] for n in range(150)]}
    )
    calls = pa.Table.from_batches(
        child_process.call_for_rows(program, 5, 1, [batch])
    ).to_pydict()
    values, pids = zip(*(map(int, result.split()) for result in calls["result"]))
    assert sorted(zip(calls["id"], values)) == [(n, n % 7) for n in range(150)]
    assert len(set(pids)) == 150
    assert threads == {threading.current_thread()}


def test_calls_do_not_leak_file_descriptors_even_on_launch_failure(tmp_path):
    program = write_script(tmp_path / "run", 'echo said; : > "$1"; exit "$2"')
    initial_fd_count = len(os.listdir("/dev/fd"))
    for exit_code in range(20):
        assert call(program, [str(exit_code)], str(tmp_path), 5).exit_code == exit_code
        with pytest.raises(FileNotFoundError):
            call(str(tmp_path / "missing"), [], str(tmp_path), 5)
    assert len(os.listdir("/dev/fd")) <= initial_fd_count


def test_slow_call_does_not_block_other_calls(spark, tmp_path):
    # The first call blocks until all the others have run.
    body = (
        f'cd "{tmp_path}"; echo >> started; echo "$2" > "$1"; mkdir first || exit 0\n'
        'until [ "$(wc -l < started)" -eq 60 ]; do sleep 0.05; done'
    )
    program = ExternalProgram(
        write_script(tmp_path / "run", body), timedelta(seconds=10), concurrency=2
    )
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: 1}):
        actual = collect_sorted_rows(
            call_program(spark.range(60), program, ["id"]), "id", "outcome", "result"
        )
    assert actual == [(row_id, "ok", f"{row_id}\n".encode()) for row_id in range(60)]


def test_hanging_calls_time_out_concurrently(spark, tmp_path):
    data_dir = write_table(
        tmp_path, PROGRAM_INPUTS, [(row_id, "key", "~") for row_id in range(6)]
    )
    start = time.monotonic()
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: 1}):
        actual = collect_sorted_rows(external_failures(spark, data_dir))
    assert time.monotonic() - start < 6 * 5
    assert actual == [(row_id, "timeout", None, None) for row_id in range(6)]


def test_background_process_can_write_to_stdout_after_call_returns(tmp_path):
    body = '(sleep 0.5; head -c 300000 /dev/zero && : > "$2") & echo early; exit 1'
    program = write_script(tmp_path / "run", body)
    done_marker = tmp_path / "done"
    assert (
        call(program, [str(done_marker)], str(tmp_path), timeout=5).output_log
        == b"early\n"
    )
    deadline = time.monotonic() + 20
    while not done_marker.exists() and time.monotonic() < deadline:
        time.sleep(0.05)
    assert done_marker.exists()


@pytest.mark.parametrize("has_exit_notices", [True, False])
def test_exit_and_timeout_are_detected_after_output_streams_close(
    tmp_path, monkeypatch, has_exit_notices
):
    if not has_exit_notices:
        monkeypatch.delattr(os, "pidfd_open", raising=False)
    program = write_script(
        tmp_path / "run", 'echo said; exec >&- 2>&-; sleep "$2"; exit 4'
    )
    assert call(program, ["0.1"], str(tmp_path), 9) == CallResult(
        "nonzero_exit", 4, None, b"said\n", b""
    )
    assert call(program, ["60"], str(tmp_path), 1) == CallResult(
        "timeout", None, None, b"said\n", b""
    )


def test_zero_concurrency_is_rejected():
    with pytest.raises(ValueError):
        ExternalProgram("any", concurrency=0)
