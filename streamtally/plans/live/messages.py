"""Parse the game's message stream and ingest it into a typed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators.events import accepted, is_complete, parse_messages, rejected
from streamtally.sources.streams import Source
from streamtally.sources.tables import GAME_MESSAGES, MESSAGE_SCHEMA
from streamtally.streaming.intake import Parser
from streamtally.streaming.output import LiveOutput, replay
from streamtally.workspace import cached

log = logging.getLogger(__name__)

EVENT_SCHEMA = (
    "message_id bigint, publish_time timestamp, user string, team string, score int, "
    "payload_ms bigint, event_time timestamp"
)
MESSAGE_PARSER = Parser(parse_messages, raw=("payload", "attributes"))
EVENT_PARSER = Parser(
    lambda df: df.withColumn("reject_reason", F.when(~is_complete(), "incomplete"))
)


def start_message_ingest(messages: Source, output: LiveOutput) -> list[StreamingQuery]:
    """Route each delivered message to the typed ``events`` table, or to ``rejects`` if malformed."""
    events_table = output.append_table("events", EVENT_SCHEMA)
    rejects_table = output.append_table(
        "rejects", f"{MESSAGE_SCHEMA}, reject_reason string"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            events_table.append(
                accepted(batch_df).select(*events_table.schema.names), batch_id
            )
            rejects_table.append(
                rejected(batch_df).select(*rejects_table.schema.names), batch_id
            )
        if reject_count := rejects_table.read_commit(batch_id).count():
            log.warning(
                "batch %d: %d malformed messages went to %s",
                batch_id,
                reject_count,
                rejects_table.path,
            )

    parsed_df = parse_messages(messages.stream).withColumnRenamed(
        "timestamp_ms", "payload_ms"
    )
    return [output.each_batch(parsed_df, "events", write_batch)]


def ingest_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the game topic and return all well-formed deliveries as typed events."""
    return replay(spark, GAME_MESSAGES, data_dir, start_message_ingest).read("events")
