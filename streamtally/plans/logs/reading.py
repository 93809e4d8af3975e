"""Shared input for log jobs: read the files, parse events and report malformed lines."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.operators.counters import Counters
from streamtally.operators.events import (
    EVENT_FIELDS,
    REJECT_REASONS,
    accepted,
    parse_lines,
    rejected,
)
from streamtally.operators.totals import aggregate_by_key
from streamtally.sinks.tables import save_snapshot
from streamtally.sources.text_files import read_lines
from streamtally.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)


class GameLogs:
    """Parses the log files at ``path`` into ``events``. Malformed lines are dropped and counted."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        has_reason = {
            reason: F.col("reject_reason") == reason for reason in REJECT_REASONS
        }
        self._counters = Counters(
            parse_lines(read_lines(spark, path)),
            lines=F.count(F.lit(1)),
            **{reason: F.count_if(has_reason[reason]) for reason in REJECT_REASONS},
            **{
                f"{r}_example": F.min(F.when(has_reason[r], F.col("line_text")))
                for r in REJECT_REASONS
            },
        )
        self.events = accepted(self._counters.rows).select(*EVENT_FIELDS)

    def report(self, rejects: str | None = None) -> dict[str, int]:
        """Log a warning for each reject reason found and return the line counts.

        Call this after an action on ``events``. If ``rejects`` is set, all malformed lines are
        written to the table at that path.
        """
        metrics = self._counters.values()
        for reason in REJECT_REASONS:
            if metrics[reason]:
                log.warning(
                    "dropped %d lines of %s as %s, such as %.200r",
                    metrics[reason],
                    self._path,
                    reason,
                    metrics[f"{reason}_example"],
                )
        error_count = sum(metrics[reason] for reason in REJECT_REASONS)
        if rejects:
            error_count = save_rejects(self._spark, self._path, rejects).count()
        return {"lines": metrics["lines"], "parse_errors": error_count}


def save_rejects(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    log_name: Column | None = None,
) -> DataFrame:
    """Overwrite the snapshot table at ``table_path`` with the malformed input lines.

    Returns the saved ``(file_name, line_no, reason, line_text)`` rows, read back from the table.
    ``log_name`` optionally derives the file name from ``file_path``; lines in files with the same
    name are numbered consecutively, in path order.

    A task reading a file split does not know how many lines precede it. Valid lines are therefore
    reduced to per-split counts, which give the offsets needed to number the malformed lines.
    """
    file_path = F.col("file_path")
    lines = spark.read.text(input_path).select(
        F.col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    split_keys = ["file_path", "file_block_start"]
    is_rejected = F.isnotnull("reject_reason")
    reject_cols = {
        "line_text": F.when(is_rejected, F.col("line_text")),
        "own": F.when(is_rejected, F.col("row")),
    }
    line_counts = (
        parse_lines(lines)
        .withColumns(reject_cols)
        .groupBy(*split_keys, "reject_reason", *reject_cols)
        .agg(F.count("*").alias("lines"), F.min("row").alias("row"))
    )
    with scratch_folder(spark, "rejects") as scratch_dir:
        line_counts = materialize(line_counts, scratch_dir)
        running_count = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy(*split_keys)
        )
        split_offsets = (
            aggregate_by_key(line_counts, split_keys, {"lines": F.sum, "row": F.min})
            .withColumn("file_name", file_path if log_name is None else log_name)
            .select(
                *split_keys,
                "file_name",
                (running_count - F.col("lines") - F.col("row")).alias("shift"),
            )
        )
        rejected_lines = rejected(line_counts).join(split_offsets, split_keys)
        line_no = (F.col("row") + F.col("shift") + 1).alias("line_no")
        reason = F.col("reject_reason").alias("reason")
        return save_snapshot(
            rejected_lines.select("file_name", line_no, reason, "line_text"), table_path
        )
