"""Row-level transformations: splitting, projection, filtering and event-time assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, is_full_match
from streamtally.functions.times import HOUR, shift
from streamtally.operators import words
from streamtally.operators.events import filter_by_period
from streamtally.operators.totals import with_window_start
from streamtally.plans.broker.consumers import log_records, with_log_line
from streamtally.plans.broker.topic_tables import SCORES_TOPIC
from streamtally.plans.events import game_events, read_log_events
from streamtally.plans.logs.scores import CONTEST_START, CONTEST_STOP
from streamtally.plans.text.word_counts import SPREAD_START
from streamtally.sources.kafka import decode_topic
from streamtally.sources.tables import KAFKA_RECORDS, TEXT_LINES, TEXT_MESSAGES
from streamtally.workspace import new_folder

CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}+"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word occurrence in the text corpus with its line ID."""
    return words.tokenize(TEXT_LINES.read(spark, data_dir), "line_text", "line_id")


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the text messages on non-letter characters and drop empty tokens."""
    tokens = F.explode(F.split(decode_utf8("payload"), r"\P{L}+")).alias("word")
    messages = TEXT_MESSAGES.read(spark, data_dir)
    return messages.select("message_id", tokens).where(F.col("word") != "")


def regex_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that consist of one uppercase letter followed only by lowercase letters."""
    counts = words.count_words(TEXT_LINES.read(spark, data_dir), "line_text")
    return counts.where(is_full_match("word", CAPITALIZED_WORD_PATTERN))


def key_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the team and score of each log event."""
    return read_log_events(spark, data_dir).select("team", "score")


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log events strictly inside the contest period."""
    return filter_by_period(
        read_log_events(spark, data_dir), CONTEST_START, CONTEST_STOP
    ).drop("event_time")


def tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a line for each record in the scores topic and pass the records through unchanged."""
    records = decode_topic(KAFKA_RECORDS.read(spark, data_dir), SCORES_TOPIC)
    logged = with_log_line(records.select("record_key", "record_value"))
    log_records(logged, new_folder(spark, "tap_log"))
    return logged


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log events between 1970 and 2100, with event time from epoch milliseconds."""
    return filter_by_period(read_log_events(spark, data_dir))


def spread_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line of the text corpus a reproducible random event time within one hour."""
    lines = TEXT_LINES.read(spark, data_dir).select("line_id")
    stop = SPREAD_START + HOUR
    return words.with_random_times(lines, SPREAD_START, stop, identity=F.col("line_id"))


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of each event's hourly tumbling window."""
    return with_window_start(game_events(spark, data_dir)).select(
        "event_id", "window_start", shift("window_start", HOUR).alias("window_end")
    )
