"""Kafka consumers that decode a topic as text, from the beginning or from committed offsets."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.text import null_as_word, escape_newlines
from streamtally.operators.totals import broadcast_if_small, aggregate_by_key
from streamtally.plans.broker.offsets import get_latest_commits
from streamtally.sinks.text import write_lines
from streamtally.sources.archives import Archive
from streamtally.sources.kafka import check_offset_reset, decode_topic
from streamtally.sources.streams import Source
from streamtally.sources.tables import KAFKA_RECORDS, OFFSET_COMMITS
from streamtally.streaming.output import LiveOutput, await_all, replay
from streamtally.workspace import cached

CHAT_TOPIC = "chat"
TAP_GROUP = "tap"
POSITION_SCHEMA = "topic string, partition_no bigint, next_offset bigint"
CONSUMED_SCHEMA = "record_key string, record_value string, log_line string"
START_SCHEMA = "partition_no bigint, next_offset bigint, started_from string"
RESUMED_SCHEMA = (
    "partition_no bigint, offset_no bigint, record_key string, record_value string, "
    "started_from string"
)


def with_log_line(records: DataFrame) -> DataFrame:
    """Add a ``log_line`` column formatted as ``received <key> <value>``."""
    parts = (
        F.lit("received"),
        null_as_word("record_key"),
        null_as_word("record_value"),
    )
    return records.withColumn("log_line", F.concat_ws(" ", *parts))


def log_records(records: DataFrame, folder: str) -> None:
    """Write each record's ``log_line`` as text, escaping embedded newlines."""
    write_lines(
        records.select(escape_newlines("log_line").alias("output_line")), folder
    )


def start_tap(
    records: Source, output: LiveOutput, topic: str = CHAT_TOPIC
) -> list[StreamingQuery]:
    """Append the topic's keys and values to the ``records`` table and log each record.

    Text logs are written to ``log/batch-<id>`` and consumer offsets to the ``positions`` table.
    """
    records_table = output.append_table("records", CONSUMED_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_records(batch_df, output.path(f"log/batch-{batch_id}"))
        records_table.append(batch_df.select(*records_table.schema.names), batch_id)

    decoded_df = with_log_line(decode_topic(records.stream, topic))
    return _start_consumer(records, decoded_df, output, "tap", write_batch)


def start_takeover(
    records: Source,
    output: LiveOutput,
    commits: DataFrame,
    retained: DataFrame | None = None,
    topic: str = CHAT_TOPIC,
    group: str = TAP_GROUP,
    offset_reset: str = "earliest",
) -> list[StreamingQuery]:
    """Resume from the committed offsets of ``group``, appending to the ``records`` table.

    A partition without a commit is read from the beginning or, with ``offset_reset="latest"``,
    from the current end of ``retained``. A broker source given ``committed_offsets`` seeks to these
    offsets itself and does not need ``retained``. Starting offsets are fixed on the first run, and
    consumer offsets are written to the ``positions`` table.
    """
    check_offset_reset(offset_reset)
    start_offsets_table = output.snapshot_table("starting_points", START_SCHEMA)
    if not start_offsets_table.commits():
        start_offsets_table.replace(
            _starting_offsets(commits, retained, topic, group, offset_reset)
        )
    unread_df = (
        decode_topic(records.stream, topic)
        .join(broadcast_if_small(start_offsets_table.read()), "partition_no", "left")
        .where(F.isnull("next_offset") | (F.col("offset_no") >= F.col("next_offset")))
        .fillna("reset", ["started_from"])
    )
    records_table = output.append_table("records", RESUMED_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_table.append(batch_df.select(*records_table.schema.names), batch_id)

    return _start_consumer(records, unread_df, output, "takeover", write_batch)


def committed_offsets(commits: DataFrame, topic: str, group: str) -> dict[int, int]:
    """Return the next offset to read for each partition in which ``group`` has a commit."""
    offsets_df = _starting_offsets(commits, None, topic, group, "earliest")
    return dict(offsets_df.select("partition_no", "next_offset").collect())


def _start_consumer(
    source: Source,
    stream_df: DataFrame,
    output: LiveOutput,
    query_name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> list[StreamingQuery]:
    """Write each micro-batch, recording an offset only after all earlier records are written.

    Archive files are unordered, so their offsets are recorded only after the last file is read.
    """
    positions_table = output.append_table("positions", POSITION_SCHEMA)
    is_ordered = not isinstance(source, Archive)
    progress_table = (
        positions_table
        if is_ordered
        else output.append_table("_state/reached", POSITION_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(batch_df, batch_id)
            progress_table.append(get_next_offsets(batch_df), batch_id)

    query = output.each_batch(stream_df, query_name, process_batch)
    if not is_ordered:
        await_all([query])
        max_offsets_df = aggregate_by_key(
            progress_table.read(), ["topic", "partition_no"], {"next_offset": F.max}
        )
        if progress_table.commits():
            positions_table.append(max_offsets_df, progress_table.latest())
    return [query]


def _starting_offsets(
    commits: DataFrame,
    retained: DataFrame | None,
    topic: str,
    group: str,
    offset_reset: str,
) -> DataFrame:
    group_commits_df = commits.where(
        (F.col("topic") == topic) & (F.col("group_name") == group)
    )
    committed_df = get_latest_commits(group_commits_df).select(
        "partition_no", "next_offset", F.lit("commit").alias("started_from")
    )
    if offset_reset == "earliest" or retained is None:
        return committed_df
    end_offsets_df = get_next_offsets(retained.where(F.col("topic") == topic)).drop(
        "topic"
    )
    uncommitted_df = end_offsets_df.join(committed_df, "partition_no", "left_anti")
    return committed_df.unionByName(
        uncommitted_df.withColumn("started_from", F.lit("reset"))
    )


def get_next_offsets(records: DataFrame) -> DataFrame:
    next_offset = (F.max("offset_no") + 1).alias("next_offset")
    return records.groupBy("topic", "partition_no").agg(next_offset)


def kafka_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record consumed from the chat topic, with its log line."""
    return replay(spark, KAFKA_RECORDS, data_dir, start_tap).read("records")


def kafka_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat records consumed when resuming from the ``tap`` group's offsets."""
    job = partial(
        start_takeover,
        commits=OFFSET_COMMITS.read(spark, data_dir),
        retained=KAFKA_RECORDS.read(spark, data_dir),
    )
    return replay(spark, KAFKA_RECORDS, data_dir, job).read("records")
