"""Tables materialized from a Kafka topic: latest values, validated scores and word counts."""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.json_fields import (
    ALLOW_DUPLICATE_KEYS_CONF,
    is_single_json_value,
    parse_json_with_sentinel,
    get_typed_field,
)
from streamtally.operators.words import tokenize
from streamtally.plans.broker.consumers import CHAT_TOPIC
from streamtally.sinks.tables import DELETED, KeyedTable
from streamtally.sources.kafka import decode_topic
from streamtally.sources.streams import Source
from streamtally.sources.tables import KAFKA_RECORDS
from streamtally.streaming.output import LiveOutput, replay
from streamtally.workspace import cached

SCORES_TOPIC = "scores"
SCORE_FIELDS = {
    "user": "string",
    "team": "string",
    "score": "int",
    "timestamp_ms": "bigint",
}
RECORD_KEY = ["partition_no", "offset_no"]
RECORD_KEY_SCHEMA = "partition_no bigint, offset_no bigint"
# Maps each status to its target table and the columns that follow RECORD_KEY_SCHEMA.
STATUS_TABLES = {
    "ok": ("scores", "user string, team string, score int, timestamp_ms bigint"),
    "deleted": ("deletions", "record_key string"),
    "rejected": ("quarantine", "record_key string, raw_value binary"),
}


def latest_values_table(output: LiveOutput) -> KeyedTable:
    schema = "record_key string, record_value string, record_time timestamp"
    return output.keyed_table("latest_values", schema, ["record_key"])


def start_latest_by_key(
    records: Source, output: LiveOutput, topic: str = SCORES_TOPIC
) -> list[StreamingQuery]:
    """Upsert each key's latest value into ``latest_values``; a tombstone (null) deletes the key.

    Tombstones are retained in the streaming state, so an older record cannot restore a deleted key.
    """
    version = F.struct("record_time", *RECORD_KEY, "record_value")
    changes_df = (
        decode_topic(records.stream, topic)
        .where(F.col("record_key").isNotNull())
        .groupBy("record_key")
        .agg(F.max(version).alias("latest"))
        .select("record_key", "latest.record_value", "latest.record_time")
        .withColumn(DELETED, F.isnull("record_value"))
    )
    table = latest_values_table(output)
    return [output.each_batch(changes_df, "latest_values", table.upsert, "update")]


def validate_scores(records: DataFrame) -> DataFrame:
    """Parse ``SCORE_FIELDS`` from each JSON value and add a ``status``: ok, deleted or rejected."""
    fields = {
        name: get_typed_field("_json", name, dtype)
        for name, dtype in SCORE_FIELDS.items()
    }
    is_valid = reduce(
        and_, map(F.isnotnull, fields), is_single_json_value("_json", "record_value")
    )
    status = (
        F.when(F.isnull("record_value"), "deleted")
        .when(is_valid, "ok")
        .otherwise("rejected")
    )
    parsed_df = records.withColumn(
        "_json", parse_json_with_sentinel("record_value")
    ).withColumns(fields)
    return parsed_df.withColumn("status", status).drop("_json")


def start_json_loader(
    records: Source, output: LiveOutput, topic: str = SCORES_TOPIC
) -> list[StreamingQuery]:
    """Append each score message to ``scores``, ``deletions`` or ``quarantine`` by status."""
    tables = {
        status: output.append_table(name, f"{RECORD_KEY_SCHEMA}, {columns}")
        for status, (name, columns) in STATUS_TABLES.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for status, table in tables.items():
                status_df = batch_df.where(F.col("status") == status)
                table.append(status_df.select(*table.schema.names), batch_id)

    decoded_df = decode_topic(
        records.stream.withColumn("raw_value", F.col("record_value")), topic
    )
    validated_df = validate_scores(decoded_df)
    return [
        output.each_batch(
            validated_df, "scores", write_batch, settings=ALLOW_DUPLICATE_KEYS_CONF
        )
    ]


def read_json_outcomes(output: LiveOutput) -> DataFrame:
    """Return one row per record processed by the loader; only valid records have score fields."""
    status_dfs = (
        output.read(name).withColumn("status", F.lit(status))
        for status, (name, _) in STATUS_TABLES.items()
    )
    records_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), status_dfs
    )
    return records_df.select(*RECORD_KEY, "status", *SCORE_FIELDS)


def topic_words_table(output: LiveOutput) -> KeyedTable:
    schema = "word string, word_count bigint, first_seen timestamp, last_seen timestamp"
    return output.keyed_table("topic_words", schema, ["word"])


def start_topic_word_count(
    records: Source, output: LiveOutput, topic: str = CHAT_TOPIC
) -> list[StreamingQuery]:
    """Maintain all-time word counts for the topic's values in ``topic_words``."""
    counts_df = (
        tokenize(decode_topic(records.stream, topic), "record_value", "record_time")
        .groupBy("word")
        .agg(
            F.count("*").alias("word_count"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
    )
    return [
        output.each_batch(
            counts_df, "topic_words", topic_words_table(output).upsert, "update"
        )
    ]


def kafka_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each key in the scores topic, excluding deleted keys."""
    return latest_values_table(
        replay(spark, KAFKA_RECORDS, data_dir, start_latest_by_key)
    ).read()


def kafka_json_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record in the scores topic with its status and, if valid, its typed fields."""
    return read_json_outcomes(replay(spark, KAFKA_RECORDS, data_dir, start_json_loader))


def kafka_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time word counts for the chat topic, with first-seen and last-seen timestamps."""
    return topic_words_table(
        replay(spark, KAFKA_RECORDS, data_dir, start_topic_word_count)
    ).read()
