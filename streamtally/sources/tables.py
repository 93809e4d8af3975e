"""Standard input table definitions: names, schemas and arrival order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class InputTable:
    """A Parquet table stored as a file or directory at ``<data_dir>/<name>.parquet``.

    For an archived stream, ``arrival_order`` lists the ordering columns and ``arrival_time`` names
    the timestamp column that drives the watermark in streaming jobs.
    """

    name: str
    schema: str
    arrival_order: tuple[str, ...] = ()
    arrival_time: str | None = None

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read_from(spark, self.path(data_dir))

    def read_from(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet files at ``path`` using this table's schema."""
        return spark.read.schema(self.schema).parquet(path)


LINE_SCHEMA = "line_id bigint, file_name string, line_text string"
MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp, payload binary, attributes map<string,string>"

GAME_EVENTS = InputTable(
    "game_events",
    "event_id bigint, user_name string, team_name string, score int, "
    "event_time timestamp, received_at timestamp",
    arrival_order=("received_at", "event_id"),
    arrival_time="received_at",
)
GAME_LOG_LINES = InputTable("game_log_lines", LINE_SCHEMA)
GAME_MESSAGES = InputTable(
    "game_messages",
    MESSAGE_SCHEMA,
    arrival_order=("publish_time", "message_id"),
    arrival_time="publish_time",
)
TEAM_SCORE_LOG = InputTable(
    "team_score_log",
    "team_name string, total_score bigint, window_start string, processing_time string, "
    "timing string",
)
USER_LABELS = InputTable(
    "user_labels", "user_name string, is_robot boolean, labelled_at timestamp"
)
TEXT_LINES = InputTable("text_lines", LINE_SCHEMA)
TEXT_MESSAGES = InputTable(
    "text_messages",
    MESSAGE_SCHEMA,
    arrival_order=("publish_time", "message_id"),
    arrival_time="publish_time",
)
DOCUMENTS = InputTable("documents", "doc_id bigint, text string, lang string")
KAFKA_RECORDS = InputTable(
    "kafka_records",
    "topic string, partition_no bigint, offset_no bigint, record_time timestamp, "
    "record_key binary, record_value binary",
    arrival_order=("offset_no", "partition_no", "topic"),
)
OFFSET_COMMITS = InputTable(
    "offset_commits",
    "commit_id bigint, group_name string, topic string, partition_no bigint, "
    "next_offset bigint, committed_at timestamp",
)
PROGRAM_INPUTS = InputTable(
    "program_inputs", "input_id bigint, input_key string, input_value string"
)
