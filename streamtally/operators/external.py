"""Run an external program for each row of a DataFrame.

A program is invoked as ``program result_file argument ...`` and writes its result to that file;
stdout and stderr are only logs. Spark may retry tasks, so calls must be idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamtally.functions.text import decode_utf8, lines_of, null_as_word
from streamtally.operators.child_process import call_for_rows
from streamtally.session import get_parallelism, pickle_by_value
from streamtally.storage import Location

# Default timeout per call.
CALL_TIMEOUT = timedelta(seconds=3600)
# Limits how many calls are repeated when a task is retried.
CALLS_PER_TASK = 10_000
# Above this many tasks per core, idle cores in the final wave cost little.
_TASK_ROUNDING_LIMIT_PER_CORE = 10
MAX_PROGRAM_BYTES = 256 * 1024 * 1024
CALL_SCHEMA = (
    "outcome string, exit_code int, result binary, output_log binary, error_log binary"
)


class ProgramFailedError(RuntimeError):
    """Raised when a call fails in a job that requires every call to succeed."""


@dataclass(frozen=True)
class ExternalProgram:
    """An executable on any file system Spark can read, run ``concurrency`` at a time per task."""

    path: str
    timeout: timedelta = CALL_TIMEOUT
    concurrency: int = 1

    def __post_init__(self) -> None:
        if self.timeout <= timedelta(0) or self.concurrency < 1:
            raise ValueError("the timeout and the concurrency must be positive")

    def ship(self, spark: SparkSession) -> Broadcast:
        """Broadcast the program's bytes to the executors that will run it.

        A file distributed with ``addFile`` would be fetched by every later executor, for any job,
        and would conflict with other programs of the same name.
        """
        file = Location(spark, self.path)
        if not file.exists():
            raise FileNotFoundError(f"there is no program {self.path}")
        if file.size() > MAX_PROGRAM_BYTES:
            raise ValueError(
                f"{self.path} is too large to ship; install it and ship a launcher"
            )
        return spark.sparkContext.broadcast(file.read_bytes())


def call_program(
    rows: DataFrame, program: ExternalProgram, arguments: Sequence[Column | str]
) -> DataFrame:
    """Call the program once per row and add the columns of ``CALL_SCHEMA``.

    Null arguments are passed as the string ``null``. ``outcome`` is ``bad_argument`` (too long or
    rejected by the OS; never started), ``timeout``, ``nonzero_exit``, ``no_result`` or ``ok``.
    Successful calls have a ``result``; failed calls have logs. Every action on the returned
    DataFrame reruns the calls, so materialize it before reusing it or passing it to another program.
    """
    spark = rows.sparkSession
    process_batches = partial(
        pickle_by_value(call_for_rows),
        program.ship(spark),
        program.timeout.total_seconds(),
        program.concurrency,
    )
    # Repartition evenly, since a call is far more expensive than its row size suggests.
    return (
        rows.repartition(_choose_task_count(spark, rows.count()))
        .withColumn("_arguments", F.array(*map(null_as_word, arguments)))
        .mapInArrow(
            process_batches,
            StructType([*rows.schema, *StructType.fromDDL(CALL_SCHEMA)]),
        )
    )


def _choose_task_count(spark: SparkSession, calls: int) -> int:
    """Choose a task count, rounding small ones up to a multiple of the cores to avoid idle cores."""
    n_tasks = max(get_parallelism(spark), math.ceil(calls / CALLS_PER_TASK))
    n_cores = min(get_parallelism(spark), spark.sparkContext.defaultParallelism)
    tasks_per_core = math.ceil(n_tasks / n_cores)
    return (
        tasks_per_core * n_cores
        if tasks_per_core <= _TASK_ROUNDING_LIMIT_PER_CORE
        else n_tasks
    )


def result_lines(calls: DataFrame, *keep: str) -> DataFrame:
    """Explode successful results into one row per line: ``line_no`` (1-based), ``result_line``."""
    lines = F.posexplode(lines_of(decode_utf8("result"))).alias(
        "line_no", "result_line"
    )
    return calls.select(*keep, lines).withColumn("line_no", F.col("line_no") + 1)


def first_line(log_col: str) -> Column:
    """Return the first line of a log column as text, or null if the log is empty."""
    return F.get(lines_of(decode_utf8(log_col)), 0)


def failed_calls(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("outcome") != "ok").drop("result")


def require_success(calls: DataFrame) -> None:
    """Raise ``ProgramFailedError`` with the first line of each log if any call failed."""
    log_lines = (
        first_line(log_col).alias(log_col) for log_col in ("output_log", "error_log")
    )
    failure = failed_calls(calls).select("outcome", "exit_code", *log_lines).first()
    if failure:
        raise ProgramFailedError(f"a call failed: {failure.asDict()}")
