"""Text file sources and sinks. Each query writes files and returns the data read back from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, format_record, escape_newlines
from streamtally.functions.times import HOUR
from streamtally.operators.totals import with_window_start, count_and_sum_scores
from streamtally.plans.events import read_log_events
from streamtally.sinks.text import (
    read_output_lines,
    read_window_lines,
    write_lines,
    write_window_lines,
)
from streamtally.sources.tables import GAME_LOG_LINES, TEXT_LINES, TEXT_MESSAGES
from streamtally.sources.text_files import read_lines, unpacked_lines
from streamtally.workspace import materialize, new_folder


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the game log files using a glob pattern."""
    with unpacked_lines(spark, GAME_LOG_LINES, data_dir) as input_dir:
        return materialize(read_lines(spark, f"{input_dir}/*.txt"))


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the text corpus as sharded text files."""
    output_dir = new_folder(spark, "text_export")
    lines = TEXT_LINES.read(spark, data_dir)
    write_lines(lines.withColumnRenamed("line_text", "output_line"), output_dir)
    return read_output_lines(spark, output_dir)


def windowed_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the text messages, one per line, in a directory per hour of publish time."""
    output_dir = new_folder(spark, "message_archive")
    messages = TEXT_MESSAGES.read(spark, data_dir).where(F.isnotnull("payload"))
    lines = messages.withColumn("output_line", escape_newlines(decode_utf8("payload")))
    write_window_lines(with_window_start(lines, HOUR, "publish_time"), output_dir, HOUR)
    return read_window_lines(spark, output_dir)


def record_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each team's event count and total score from the log files as labelled text."""
    output_dir = new_folder(spark, "team_records")
    totals = count_and_sum_scores(read_log_events(spark, data_dir), "team")
    line = format_record({name: F.col(name) for name in totals.columns})
    write_lines(totals.withColumn("output_line", line), output_dir)
    return read_output_lines(spark, output_dir)
