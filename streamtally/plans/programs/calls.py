"""Jobs that run an external program on every row, save its output and record failed calls.

The queries use the sample programs in ``bin``; the jobs accept any program.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators.external import (
    CALL_TIMEOUT,
    ExternalProgram,
    call_program,
    failed_calls,
    first_line,
    require_success,
    result_lines,
)
from streamtally.operators.words import count_words
from streamtally.sinks.tables import save_snapshot
from streamtally.sources.tables import PROGRAM_INPUTS
from streamtally.workspace import materialize, new_folder, scratch_folder

SAMPLE_PROGRAMS = f"file:{Path(__file__).resolve().parent / 'bin'}"
SAMPLE_CHAIN = ("echo.sh", "relay.sh")
SHORT_TIMEOUT = timedelta(seconds=5)
# A hung call uses no CPU, so other calls can run concurrently until it times out.
UNRELIABLE_CONCURRENCY = 6


def run_program(
    rows: DataFrame,
    program: ExternalProgram,
    arguments: Sequence[Column | str],
    folder: str,
    keep: Callable[[DataFrame], DataFrame],
    strict: bool = False,
) -> DataFrame:
    """Call ``program`` per row, transform the calls with ``keep``, and save and return the result.

    Results are written to the ``results`` table in ``folder``, and failed calls to ``failed_calls``
    with their input and logs. With ``strict``, a failed call also fails the job before any results
    are saved.
    """
    with scratch_folder(rows.sparkSession, "calls") as scratch_dir:
        calls = materialize(call_program(rows, program, arguments), scratch_dir)
        failures = save_snapshot(failed_calls(calls), f"{folder}/failed_calls")
        if strict:
            require_success(failures)
        return save_snapshot(keep(calls), f"{folder}/results")


def run_external_chain(
    spark: SparkSession,
    rows: DataFrame | Iterable[tuple[str | None, str | None]],
    folder: str,
    program_folder: str = SAMPLE_PROGRAMS,
    programs: Sequence[str] = SAMPLE_CHAIN,
    concurrency: int = 1,
    timeout: timedelta = CALL_TIMEOUT,
    strict: bool = False,
) -> DataFrame:
    """Run the programs in sequence, passing each output line as an input to the next program.

    ``rows`` is a DataFrame with ``input_key`` and ``input_value``, or an iterable of such pairs.
    Returns ``(input_key, result_line)``. Each step writes its tables to ``<folder>/step-<n>``.
    """
    if not isinstance(rows, DataFrame):
        rows = spark.createDataFrame(list(rows), "input_key string, input_value string")
    lines = rows.select("input_key", F.col("input_value").alias("result_line"))
    for step, name in enumerate(programs, start=1):
        lines = run_program(
            lines.toDF("input_key", "input_value"),
            ExternalProgram(f"{program_folder}/{name}", timeout, concurrency),
            ["input_value"],
            f"{folder}/step-{step}",
            lambda calls: result_lines(calls, "input_key").drop("line_no"),
            strict,
        )
    return lines


def external_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain two echo programs and return the output lines with their input keys."""
    rows = PROGRAM_INPUTS.read(spark, data_dir)
    return run_external_chain(spark, rows, new_folder(spark, "external_chain"))


def external_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-argument program on each input and return one row per output line."""

    def extract_lines(calls: DataFrame) -> DataFrame:
        return result_lines(calls, "input_id", "input_key")

    return _run_sample(
        spark, data_dir, "tag_words.sh", extract_lines, [F.lit("w"), "input_value"]
    )


def external_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a program's raw output bytes for each input, or null if the call failed."""

    def select_bytes(calls: DataFrame) -> DataFrame:
        return calls.select(
            "input_id", "input_key", F.col("result").alias("result_bytes")
        )

    return _run_sample(spark, data_dir, "frame.sh", select_bytes)


def external_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and first error log line of each call to an unreliable program."""

    def select_outcomes(calls: DataFrame) -> DataFrame:
        error_line = first_line("error_log").alias("error_line")
        return calls.select("input_id", "outcome", "exit_code", error_line)

    limits = {"timeout": SHORT_TIMEOUT, "concurrency": UNRELIABLE_CONCURRENCY}
    return _run_sample(spark, data_dir, "unreliable.sh", select_outcomes, **limits)


def external_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in a text converter's output, and the number of inputs that produced it."""

    def aggregate_word_counts(calls: DataFrame) -> DataFrame:
        counts_per_input = count_words(calls, decode_utf8("result"), "input_id")
        return counts_per_input.groupBy("word").agg(
            F.sum("word_count").alias("word_count"), F.count("*").alias("input_count")
        )

    return _run_sample(spark, data_dir, "lower_case.sh", aggregate_word_counts)


def _run_sample(
    spark: SparkSession,
    data_dir: str,
    name: str,
    keep: Callable[[DataFrame], DataFrame],
    arguments: Sequence[Column | str] = ("input_value",),
    timeout: timedelta = CALL_TIMEOUT,
    concurrency: int = 1,
) -> DataFrame:
    rows = PROGRAM_INPUTS.read(spark, data_dir)
    program = ExternalProgram(f"{SAMPLE_PROGRAMS}/{name}", timeout, concurrency)
    return run_program(
        rows, program, arguments, new_folder(spark, "program_calls"), keep
    )
