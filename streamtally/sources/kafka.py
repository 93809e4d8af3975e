"""Read Kafka topics as streams of records or messages.

Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath. Records use the
``kafka_records`` table schema, so the same job can run unchanged on an archive.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.sources.streams import Source
from streamtally.sources.tables import KAFKA_RECORDS, InputTable

# The connector's sentinel offset for each reset policy, used when there is no saved offset.
OFFSET_RESETS = {"earliest": -2, "latest": -1}
SESSION_TIMEOUT_MS = 30_000
_PARTITION_BITS = 16


def check_offset_reset(offset_reset: str) -> None:
    if offset_reset not in OFFSET_RESETS:
        raise ValueError(
            f"the offset reset must be earliest or latest, got {offset_reset!r}"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """Consumer settings for a topic. After the first run, offsets come from the job checkpoint."""

    servers: str
    topic: str
    group: str
    offset_reset: str
    records_per_batch: int = 10_000_000

    def __post_init__(self) -> None:
        for name in ("servers", "topic", "group"):
            if not getattr(self, name):
                raise ValueError(f"the Kafka {name} must be given")
        check_offset_reset(self.offset_reset)

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "kafka.group.id": self.group,
            "startingOffsets": self.offset_reset,
            "kafka.session.timeout.ms": str(SESSION_TIMEOUT_MS),
            "maxOffsetsPerTrigger": str(self.records_per_batch),
            "includeHeaders": "true",
        }

    def records(
        self, spark: SparkSession, starting_offsets: Mapping[int, int] | None = None
    ) -> Source:
        """Stream records from each partition's starting offset, defaulting to the reset policy."""
        options = self.options()
        if starting_offsets:
            default_offset = OFFSET_RESETS[self.offset_reset]
            offsets = {
                p: starting_offsets.get(p, default_offset)
                for p in range(self._partition_count(spark))
            }
            options["startingOffsets"] = json.dumps({self.topic: offsets})
        raw = spark.readStream.format("kafka").options(**options).load()
        return Source(as_records(raw), KAFKA_RECORDS)

    def messages(
        self, spark: SparkSession, table: InputTable, max_out_of_orderness: timedelta
    ) -> Source:
        """Stream records as messages, tracking arrival progress separately for each partition."""
        raw = spark.readStream.format("kafka").options(**self.options()).load()
        partition = F.col("message_id") % (1 << _PARTITION_BITS)
        return Source(as_messages(raw), table, max_out_of_orderness, lane=partition)

    def _partition_count(self, spark: SparkSession) -> int:
        """Count partitions via a batch read, which plans one task each from broker metadata alone."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic}
        return (
            spark.read.format("kafka").options(**options).load().rdd.getNumPartitions()
        )


def as_records(raw: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the ``kafka_records`` schema."""
    return raw.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("record_time"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def as_messages(raw: DataFrame) -> DataFrame:
    """Convert connector rows to messages, keeping the last header per key as an attribute."""
    headers = F.reverse("headers")
    header_keys = F.transform(headers, lambda header: header["key"])
    deduped_headers = F.filter(
        headers, lambda header, i: F.array_position(header_keys, header["key"]) == i + 1
    )
    attributes = F.transform_values(
        F.map_from_entries(deduped_headers), lambda _, raw: decode_utf8(raw)
    )
    return raw.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("publish_time"),
        F.col("value").alias("payload"),
        attributes.alias("attributes"),
    )


def decode_topic(records_df: DataFrame, topic: str) -> DataFrame:
    """Filter records to ``topic`` and decode keys and values as UTF-8, preserving nulls."""
    return records_df.where(F.col("topic") == topic).withColumns(
        {name: decode_utf8(name) for name in ("record_key", "record_value")}
    )
