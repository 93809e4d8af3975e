"""Batch word counts over text files: basic, filtered and windowed."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import is_full_match
from streamtally.functions.times import HOUR
from streamtally.operators.bags import bag_difference, require_no_difference
from streamtally.operators.counters import Counters
from streamtally.operators.totals import with_window_start
from streamtally.operators.words import (
    count_words,
    format_counts,
    line_statistics,
    parse_counts,
    with_random_times,
)
from streamtally.sinks.text import (
    read_output_lines,
    read_window_lines,
    write_lines,
    write_window_lines,
)
from streamtally.sources.tables import TEXT_LINES
from streamtally.sources.text_files import read_lines, unpacked_lines
from streamtally.workspace import materialize, new_folder

log = logging.getLogger(__name__)

# Default word filter, window size, and start of the query's one-hour random timestamp range.
FILTER_PATTERN = "Flourish|stomach"
COUNT_WINDOW = timedelta(minutes=10)
SPREAD_START = datetime(2024, 11, 1, tzinfo=timezone.utc)


def run_word_count(
    spark: SparkSession, input_path: str, output: str, shards: int | None = None
) -> dict:
    """Write a ``word: count`` line for each word in the input, and return the line statistics."""
    observed_lines = Counters(read_lines(spark, input_path), **line_statistics())
    write_lines(
        format_counts(count_words(observed_lines.rows, "line_text")), output, shards
    )
    statistics = observed_lines.values()
    log.info("counted the words of %s: %s", input_path, statistics)
    return statistics


def run_filtered_word_count(
    spark: SparkSession,
    input_path: str,
    pattern: str = FILTER_PATTERN,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Return the counts of the words that fully match ``pattern``.

    Every row also includes the number of distinct matched and unmatched words. If ``expected``
    rows of ``(word, word_count)`` are given, raise ``BagMismatchError`` on any difference.
    """
    is_match = is_full_match("word", pattern)
    observed_counts = Counters(
        count_words(read_lines(spark, input_path), "line_text"),
        matched_words=F.count_if(is_match),
        unmatched_words=F.count_if(~is_match),
    )
    matched_counts = materialize(observed_counts.rows.where(is_match))
    counters = observed_counts.values()
    log.info("filtered the words of %s by %r: %s", input_path, pattern, counters)
    if expected is not None:
        require_no_difference(
            bag_difference(matched_counts, expected, ("found", "expected"))
        )
    return matched_counts.withColumns(
        {name: F.lit(n).cast("bigint") for name, n in counters.items()}
    )


def run_windowed_word_count(
    spark: SparkSession,
    input_path: str,
    output: str,
    size: timedelta = COUNT_WINDOW,
    start: datetime | None = None,
    stop: datetime | None = None,
    shards: int | None = None,
) -> None:
    """Assign each line a random timestamp and write each window's word counts to its own directory.

    Timestamps range from ``start`` (default: now) to ``stop`` (default: one hour after ``start``).
    """
    start = start or datetime.now(timezone.utc)
    timestamped_lines = with_random_times(
        read_lines(spark, input_path), start, stop or start + HOUR
    )
    counts = count_words(
        with_window_start(timestamped_lines, size), "line_text", "window_start"
    )
    write_window_lines(format_counts(counts), output, size, shards)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on the text files and read back its output."""
    output = new_folder(spark, "word_count")
    with unpacked_lines(spark, TEXT_LINES, data_dir) as input_path:
        run_word_count(spark, input_path, output)
    return parse_counts(read_output_lines(spark, output))


def filtered_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of the matching words in the text files, with the job's counters."""
    with unpacked_lines(spark, TEXT_LINES, data_dir) as input_path:
        return run_filtered_word_count(spark, input_path)


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per ten-minute window after assigning lines random timestamps within one hour."""
    output = new_folder(spark, "windowed_word_count")
    with unpacked_lines(spark, TEXT_LINES, data_dir) as input_path:
        run_windowed_word_count(spark, input_path, output, start=SPREAD_START)
    return parse_counts(read_window_lines(spark, output), "window_start")
