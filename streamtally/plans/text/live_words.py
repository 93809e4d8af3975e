"""Streaming word counts over text messages: windowed counts, trending words and heavy hitters."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.text import decode_utf8
from streamtally.functions.times import EPOCH, MILLISECOND, shift
from streamtally.operators.totals import (
    broadcast_if_small,
    aggregate_by_key,
    with_window_start,
)
from streamtally.operators.words import (
    count_words,
    format_counts,
    parse_counts,
    tokenize,
)
from streamtally.sinks.tables import KeyedTable, SnapshotTable
from streamtally.sinks.text import read_window_lines, replace_window_lines
from streamtally.sources.streams import Source
from streamtally.sources.tables import TEXT_MESSAGES
from streamtally.storage import Location
from streamtally.streaming.clock import ARRIVED_AT, CLOCK
from streamtally.streaming.intake import Branch, Parser, start_branch
from streamtally.streaming.output import LiveOutput, replay
from streamtally.streaming.windows import with_watermark, with_deadline
from streamtally.workspace import cached

# Default window size, and the minimum count and growth factor for a word to be trending.
MESSAGE_WINDOW = timedelta(minutes=5)
TREND_MINIMUM = 5
TREND_FACTOR = 3
# A word is frequent if its relative frequency is at least 1 / FREQUENT_ONE_IN.
FREQUENT_ONE_IN = 1000
_COUNTERS_PER_FREQUENT_WORD = 4
_WORD_KEY = ["window_start", "word"]
_COUNT_SCHEMA = "window_start timestamp, word string, word_count bigint"
_TREND_SCHEMA = f"{_COUNT_SCHEMA}, previous_count bigint"


def start_streaming_word_count(
    messages: Source,
    output: LiveOutput,
    size: timedelta = MESSAGE_WINDOW,
    shards: int = 1,
) -> list[StreamingQuery]:
    """Write each publish-time window's counts to a directory under ``word_counts`` when it closes.

    Late messages are still counted, and cause their window's directory to be overwritten.
    """

    def extract_occurrences(windowed_messages: DataFrame) -> DataFrame:
        words = tokenize(windowed_messages, "text", CLOCK, ARRIVED_AT, "window_start")
        return words.withColumn("word_count", F.lit(1))

    def publish(counts: DataFrame, batch_id: int, is_revision: bool) -> None:
        replace_window_lines(
            format_counts(counts), output.path("word_counts"), size, shards
        )

    name = "word_counts"
    return _start_window_sums(
        messages, output, name, _COUNT_SCHEMA, size, extract_occurrences, publish
    )


def read_word_counts(output: LiveOutput) -> DataFrame:
    """Read the counts written so far. The directory only exists once a window has been written."""
    counts_dir = output.path("word_counts")
    if not Location(output.spark, counts_dir).exists():
        return output.spark.createDataFrame([], f"{_COUNT_SCHEMA}, output_line string")
    return parse_counts(read_window_lines(output.spark, counts_dir), "window_start")


def trending_words_table(output: LiveOutput) -> KeyedTable:
    return output.keyed_table("trending_words", _TREND_SCHEMA, _WORD_KEY)


def start_trending_words(
    messages: Source,
    output: LiveOutput,
    size: timedelta = MESSAGE_WINDOW,
    minimum: int = TREND_MINIMUM,
    factor: int = TREND_FACTOR,
) -> list[StreamingQuery]:
    """As each window closes, upsert the words whose count spiked into ``trending_words``.

    Each occurrence adds to ``word_count`` in its own window and ``previous_count`` in the next, so
    a single aggregation produces both and avoids a stream-stream self-join. A late message,
    delivered after its window has closed, revises that window and the next.
    """
    table = trending_words_table(output)

    def extract_occurrences(windowed_messages: DataFrame) -> DataFrame:
        words = tokenize(windowed_messages, "text", CLOCK, ARRIVED_AT, "window_start")
        previous_count = F.col("previous_count")
        window_start = F.when(
            previous_count == 1, shift("window_start", size)
        ).otherwise(F.col("window_start"))
        return words.withColumn("previous_count", F.explode(F.lit([0, 1]))).withColumns(
            {"window_start": window_start, "word_count": 1 - previous_count}
        )

    def publish(counts: DataFrame, batch_id: int, is_revision: bool) -> None:
        threshold = F.greatest(F.lit(minimum), factor * F.col("previous_count"))
        trending = counts.where(F.col("word_count") >= threshold)
        if is_revision:
            table.replace(counts.select("window_start").distinct(), trending, batch_id)
        else:
            table.upsert(trending, batch_id)

    name = "trending_words"
    return _start_window_sums(
        messages, output, name, _TREND_SCHEMA, size, extract_occurrences, publish
    )


def _start_window_sums(
    messages: Source,
    output: LiveOutput,
    name: str,
    schema: str,
    size: timedelta,
    extract_occurrences: Callable[[DataFrame], DataFrame],
    publish: Callable[[DataFrame, int, bool], None],
) -> list[StreamingQuery]:
    """Sum occurrences per window and word, and ``publish`` complete windows as they close.

    Late messages are never dropped. They form a separate partial sum, which is merged with the
    partial sums stored for the same window in the ``<name>_parts`` table.
    """
    partial_sums_table = output.append_table(f"{name}_parts", schema)
    aggregations = {
        column: F.sum
        for column in partial_sums_table.schema.names
        if column not in _WORD_KEY
    }
    window_end = shift("window_start", size)

    def publish_closed_windows(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            late_window_micros = F.when(
                F.col("closes_at") > window_end, F.unix_micros("window_start")
            )
            row_count, min_late_window_micros = batch.agg(
                F.count("*"), F.min(late_window_micros)
            ).first()
            if not row_count:
                return
            window_totals = batch.drop("closes_at")
            partial_sums_table.append(window_totals, batch_id)
            if min_late_window_micros is not None:
                in_revision_range = F.col("window_start") >= F.timestamp_micros(
                    F.lit(min_late_window_micros)
                )
                batch_windows = broadcast_if_small(
                    batch.select("window_start").distinct()
                )
                affected_sums = (
                    partial_sums_table.read()
                    .where(in_revision_range)
                    .join(batch_windows, "window_start")
                )
                window_totals = aggregate_by_key(
                    affected_sums, _WORD_KEY, aggregations
                ).unionByName(window_totals.where(~in_revision_range))
            publish(window_totals, batch_id, min_late_window_micros is not None)

    def start_query(stream: DataFrame) -> StreamingQuery:
        words = extract_occurrences(
            with_window_start(with_watermark(stream), size, "publish_time")
        )
        # Spark's watermark starts at the Unix epoch, so no window can close before then.
        arrival_time = F.greatest(ARRIVED_AT, F.lit(EPOCH))
        closes_at = F.when(arrival_time < window_end, window_end).otherwise(
            shift(arrival_time, MILLISECOND)
        )
        totals = aggregate_by_key(
            with_deadline(words, "closes_at", closes_at),
            ["closes_at", *_WORD_KEY],
            aggregations,
        )
        return output.each_batch(totals, name, publish_closed_windows)

    def decode_messages(raw_messages: DataFrame) -> DataFrame:
        text = decode_utf8("payload")
        null_reason = F.lit(None).cast("string")
        return raw_messages.select(
            "message_id",
            "publish_time",
            text.alias("text"),
            null_reason.alias("reject_reason"),
        )

    return start_branch(
        messages, output, Parser(decode_messages), Branch(name, start_query)
    )


def start_frequent_words(
    messages: Source, output: LiveOutput, one_in: int = FREQUENT_ONE_IN
) -> list[StreamingQuery]:
    """Maintain a Misra-Gries summary of all words seen so far, with a fixed number k of counters.

    Each batch's counts are merged into the summary, then the (k+1)-th largest count is subtracted
    from every counter (Agarwal et al., "Mergeable Summaries", 2012). The cumulative decrement,
    ``slack``, bounds every word's error and stays below ``total_words / k``.
    """
    summary = _word_summary_table(output)
    max_counters = _COUNTERS_PER_FREQUENT_WORD * one_in
    word_count = F.col("word_count")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if summary.has(batch_id):
            return
        previous_metadata = summary.notes()
        batch_counts = count_words(batch, decode_utf8("payload")).withColumn(
            "added", word_count
        )
        all_counts = batch_counts.unionByName(summary.read(), allowMissingColumns=True)
        with cached(
            aggregate_by_key(
                all_counts, ["word"], {"word_count": F.sum, "added": F.sum}
            )
        ) as merged:
            batch_word_total = merged.agg(F.sum("added")).first()[0] or 0
            top_counts = (
                merged.select(word_count)
                .orderBy(word_count.desc())
                .limit(max_counters + 1)
            )
            row_count, min_top_count = top_counts.agg(
                F.count("*"), F.min(word_count)
            ).first()
            decrement = min_top_count if row_count > max_counters else 0
            summary.replace(
                merged.where(word_count > decrement).select(
                    "word", (word_count - decrement).alias("word_count")
                ),
                batch_id,
                total_words=previous_metadata.get("total_words", 0) + batch_word_total,
                slack=previous_metadata.get("slack", 0) + decrement,
            )

    return [output.each_batch(messages.stream, "word_summary", merge_batch)]


def read_frequent_words(output: LiveOutput, one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """Return the words in the summary whose upper-bound count meets the frequency threshold."""
    summary = _word_summary_table(output)
    metadata = summary.notes()
    total_words = F.lit(metadata.get("total_words", 0)).cast("bigint")
    upper_bound = F.col("word_count") + metadata.get("slack", 0)
    return (
        summary.read()
        .where(upper_bound * one_in >= total_words)
        .select(
            "word",
            F.col("word_count").alias("approx_count"),
            total_words.alias("total_words"),
        )
    )


def _word_summary_table(output: LiveOutput) -> SnapshotTable:
    return output.snapshot_table("word_summary", "word string, word_count bigint")


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the text messages per five-minute window and read back the output files."""
    return read_word_counts(
        replay(spark, TEXT_MESSAGES, data_dir, start_streaming_word_count)
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose window count is at least 5 and at least 3 times the previous window's."""
    return trending_words_table(
        replay(spark, TEXT_MESSAGES, data_dir, start_trending_words)
    ).read()


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of all message words, using bounded memory."""
    return read_frequent_words(
        replay(spark, TEXT_MESSAGES, data_dir, start_frequent_words)
    )
