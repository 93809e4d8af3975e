"""Incrementally update all-time user totals as log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.events import accepted, parse_lines
from streamtally.operators.totals import Measures, aggregate_by_key
from streamtally.sinks.tables import KeyedTable
from streamtally.sources.text_files import stream_lines
from streamtally.streaming.output import LiveOutput, await_all

USER_SCHEMA = "user string, total_score bigint, event_count bigint, first_ms bigint, last_ms bigint"
USER_MEASURES: Measures = {
    "total_score": F.sum,
    "event_count": F.sum,
    "first_ms": F.min,
    "last_ms": F.max,
}


def run_merge_user_scores(
    spark: SparkSession, input_path: str, folder: str
) -> KeyedTable:
    """Merge log files added to ``input_path`` since the last run into ``user_totals``.

    Spark's file source checkpoints processed files, so none is loaded twice and an interrupted run
    is resumed by the next. The ``loaded_files`` table lists them for auditing only.
    """
    output = LiveOutput(spark, folder)
    totals_table = output.keyed_table("user_totals", USER_SCHEMA, ["user"])
    loaded_files_table = output.append_table(
        "loaded_files", "file_path string, line_count bigint"
    )

    def merge_batch(lines_df: DataFrame, batch_id: int) -> None:
        events_df = accepted(parse_lines(lines_df)).withColumns(
            {
                "total_score": F.col("score"),
                "event_count": F.lit(1),
                "first_ms": F.col("timestamp_ms"),
                "last_ms": F.col("timestamp_ms"),
            }
        )
        totals_table.accumulate(
            aggregate_by_key(events_df, ["user"], USER_MEASURES),
            USER_MEASURES,
            batch_id,
        )
        loaded_files_table.append(
            lines_df.groupBy("file_path").agg(F.count("*").alias("line_count")),
            batch_id,
        )

    await_all(
        [output.each_batch(stream_lines(spark, input_path), "user_totals", merge_batch)]
    )
    return totals_table
