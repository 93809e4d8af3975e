"""Tokenization, word counts and line statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import is_blank, utf16_length, words
from streamtally.functions.times import to_epoch_millis


def tokenize(
    df: DataFrame, text_col: Column | str, *keep_cols: Column | str
) -> DataFrame:
    """Explode ``text_col`` into one row per ``word`` occurrence, retaining ``keep_cols``."""
    return df.select(*keep_cols, F.explode(words(text_col)).alias("word"))


def count_words(df: DataFrame, text_col: Column | str, *keys: str) -> DataFrame:
    """Compute ``word_count`` per key and word, in batch or on a stream."""
    return (
        tokenize(df, text_col, *keys)
        .groupBy(*keys, "word")
        .agg(F.count("*").alias("word_count"))
    )


def format_counts(counts: DataFrame) -> DataFrame:
    """Add ``output_line``, formatted as ``<word>: <word_count>``."""
    return counts.withColumn("output_line", F.concat_ws(": ", "word", "word_count"))


def parse_counts(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse ``word`` and ``word_count`` from formatted output lines."""
    return lines.select(
        *keep_cols,
        F.substring_index("output_line", ": ", 1).alias("word"),
        F.substring_index("output_line", ": ", -1).cast("bigint").alias("word_count"),
        "output_line",
    )


def line_statistics(line_col: str = "line_text") -> dict[str, Column]:
    """Return aggregates for line counts, blank lines and line length in UTF-16 code units."""
    length = utf16_length(line_col)
    return {
        "line_count": F.count(F.lit(1)),
        "blank_lines": F.count_if(is_blank(line_col)),
        "total_length": F.sum(length),
        "min_length": F.min(length),
        "max_length": F.max(length),
        "mean_length": F.avg(length),
    }


def with_random_times(
    lines: DataFrame,
    start: datetime,
    stop: datetime,
    seed: int = 0,
    identity: Column | None = None,
) -> DataFrame:
    """Assign each row a uniformly distributed ``event_time`` in ``[start, stop)``.

    The time is derived from a hash of the seed and the row's ``identity``, by default its position
    in the input split. A retried task reads the same split and so generates the same times.
    """
    start_ms = to_epoch_millis(start)
    stop_ms = to_epoch_millis(stop)
    if stop_ms <= start_ms:
        raise ValueError("the time range must end after it starts")
    with_identity = lines.withColumn(
        "_identity", F.monotonically_increasing_id() if identity is None else identity
    )
    offset_ms = F.pmod(F.xxhash64(F.lit(seed), "_identity"), F.lit(stop_ms - start_ms))
    return with_identity.withColumn(
        "event_time", F.timestamp_millis(offset_ms + start_ms)
    ).drop("_identity")
