"""Parse raw log lines into a typed table, and quarantine and report malformed lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.events import (
    EVENT_FIELDS,
    REJECT_REASONS,
    accepted,
    parse_lines,
    rejected,
)
from streamtally.operators.totals import broadcast_if_small
from streamtally.plans.logs.reading import save_rejects
from streamtally.sinks.tables import AppendTable, read_table
from streamtally.sources.tables import GAME_LOG_LINES, LINE_SCHEMA
from streamtally.sources.text_files import unpacked_files
from streamtally.workspace import cached, new_folder

log = logging.getLogger(__name__)

EVENT_SCHEMA = (
    "line_id bigint, user string, team string, score int, timestamp_ms bigint"
)
QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, reject_reason string"


def run_ingest_events(lines: DataFrame, folder: str, load: int) -> dict[str, int]:
    """Append valid lines to the ``events`` table and malformed lines to ``quarantine``, in ``folder``.

    Each line is read and parsed once. Retrying with the same ``load`` ID is idempotent: it appends
    only what a failed run left unwritten.
    """
    events_table = AppendTable(lines.sparkSession, f"{folder}/events", EVENT_SCHEMA)
    quarantine_table = AppendTable(
        lines.sparkSession, f"{folder}/quarantine", QUARANTINE_SCHEMA
    )
    # Keep the file name and raw text only for malformed lines to minimize the cache size.
    raw_cols = {
        n: F.when(F.isnotnull("reject_reason"), F.col(n))
        for n in ("file_name", "line_text")
    }
    parsed_df = (
        parse_lines(lines)
        .withColumns(raw_cols)
        .select(*quarantine_table.schema.names, *EVENT_FIELDS)
    )
    with cached(parsed_df) as cached_df:
        quarantine_table.append(
            rejected(cached_df).select(*quarantine_table.schema.names), load
        )
        events_table.append(
            accepted(cached_df).select(*events_table.schema.names), load
        )
    error_count = quarantine_table.read_commit(load).count()
    log.info(
        "load %d: %d malformed lines went to %s",
        load,
        error_count,
        quarantine_table.path,
    )
    return {"parse_errors": error_count}


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log lines and return the valid, typed events from the written table."""
    output_dir = new_folder(spark, "ingest_events")
    run_ingest_events(GAME_LOG_LINES.read(spark, data_dir), output_dir, load=0)
    return read_table(spark, f"{output_dir}/events")


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed log line with its file name, position in the file and reject reason."""
    digest = F.regexp_extract("file_path", r"/file=(\w+)/piece=", 1)
    with unpacked_files(spark, GAME_LOG_LINES, data_dir) as input_path:
        rejects_df = save_rejects(
            spark, input_path, new_folder(spark, "rejects"), digest
        )
    log.info("%d lines of the log files are malformed", rejects_df.count())
    file_names_df = GAME_LOG_LINES.read(spark, data_dir).select("file_name").distinct()
    file_lookup_df = broadcast_if_small(
        file_names_df.withColumn("digest", F.md5("file_name"))
    )
    return rejects_df.withColumnRenamed("file_name", "digest").join(
        file_lookup_df, "digest"
    )[rejects_df.columns]


def parse_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed lines per log file and reject reason, to identify faulty collectors."""
    reject_reason = F.col("reject_reason")
    return (
        parse_lines(GAME_LOG_LINES.read(spark, data_dir))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(reject_reason == reason).alias(reason)
                for reason in REJECT_REASONS
            ),
            F.count_if(reject_reason.isNull()).alias("valid_lines"),
        )
    )
