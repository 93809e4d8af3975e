"""Hourly team totals from a Kafka topic, using per-partition watermarks.

A record's lateness depends only on earlier records in its partition. A partition can therefore lag
by any amount without data loss, and the totals do not depend on how partitions interleave.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.json_fields import ALLOW_DUPLICATE_KEYS_CONF
from streamtally.functions.times import HOUR
from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.operators.totals import (
    broadcast_if_small,
    aggregate_by_key,
    with_window_start,
)
from streamtally.plans.broker.consumers import POSITION_SCHEMA, get_next_offsets
from streamtally.plans.broker.topic_tables import (
    RECORD_KEY,
    RECORD_KEY_SCHEMA,
    SCORES_TOPIC,
    validate_scores,
)
from streamtally.sinks.tables import KeyedTable
from streamtally.sources.kafka import decode_topic
from streamtally.sources.streams import Source
from streamtally.sources.tables import KAFKA_RECORDS
from streamtally.streaming.intake import in_offset_order
from streamtally.streaming.output import LiveOutput, replay
from streamtally.streaming.windows import ALLOWED_LATENESS, window_expiry
from streamtally.workspace import cached

log = logging.getLogger(__name__)

TIMINGS = ("on_time", "late", "expired")


def partition_totals_table(output: LiveOutput) -> KeyedTable:
    count_fields = ", ".join(f"{timing}_records bigint" for timing in TIMINGS)
    schema = f"window_start timestamp, team string, total_score bigint, {count_fields}"
    return output.keyed_table("team_totals", schema, ["window_start", "team"])


def start_topic_scoring(
    records: Source,
    output: LiveOutput,
    topic: str = SCORES_TOPIC,
    size: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Maintain ``team_totals``, windowed by record timestamp, using per-partition watermarks.

    The watermark is the maximum timestamp of the partition's earlier valid records, excluding
    future-dated ones. Invalid, tombstone and expired records are written to ``set_aside``, and
    consumer offsets to ``positions``.
    """
    totals_table = partition_totals_table(output)
    dead_letter_table = output.append_table(
        "set_aside", f"{RECORD_KEY_SCHEMA}, reason string"
    )
    positions_table = output.append_table("positions", POSITION_SCHEMA)
    watermarks_table = output.snapshot_table(
        "_state/team_totals", "partition_no bigint, told timestamp"
    )
    is_valid = F.col("status") == "ok"
    watermark = F.greatest("carried", "before")
    reason = (
        F.when(~is_valid, F.col("status"))
        .when(watermark >= window_expiry(size, lateness), "expired")
        .when(watermark >= window_expiry(size), "late")
        .otherwise("on_time")
    )

    def write_results(classified_df: DataFrame, batch_id: int) -> None:
        has_timing = {timing: F.col("reason") == timing for timing in TIMINGS}
        dead_letter_table.append(
            classified_df.where(~is_valid | has_timing["expired"])[
                [*RECORD_KEY, "reason"]
            ],
            batch_id,
        )
        increments = with_window_start(classified_df.where(is_valid), size).groupBy(
            *totals_table.key
        )
        increments = increments.agg(
            F.sum(F.when(has_timing["expired"], 0).otherwise(F.col("score"))).alias(
                "total_score"
            ),
            *(
                F.count_if(has_timing[timing]).alias(f"{timing}_records")
                for timing in TIMINGS
            ),
        )
        totals_table.accumulate(
            increments, dict.fromkeys(totals_table.values, F.sum), batch_id
        )
        if counts := dict(
            dead_letter_table.read_commit(batch_id).groupBy("reason").count().collect()
        ):
            log.warning(
                "batch %d: %s went to %s", batch_id, counts, dead_letter_table.path
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if watermarks_table.has(batch_id):
            return
        event_time = F.col("event_time")
        valid_event_time = F.when(
            is_valid & (event_time <= datetime.now(timezone.utc)), event_time
        )
        with cached(batch_df.withColumn("told", valid_event_time)) as records_df:
            state_df = watermarks_table.read()
            ordered_df = with_preceding_aggregates(
                records_df,
                ["partition_no"],
                [F.col("offset_no")],
                maxima={"before": F.col("told")},
            )
            prev_watermarks_df = broadcast_if_small(
                state_df.withColumnRenamed("told", "carried")
            )
            classified_df = ordered_df.join(
                prev_watermarks_df, "partition_no", "left"
            ).withColumn("reason", reason)
            with cached(classified_df):
                write_results(classified_df, batch_id)
            positions_table.append(get_next_offsets(records_df), batch_id)
            combined_df = state_df.unionByName(records_df.select(*state_df.columns))
            watermarks_table.replace(
                aggregate_by_key(combined_df, ["partition_no"], {"told": F.max}),
                batch_id,
            )

    def decode_values(df: DataFrame) -> DataFrame:
        return decode_topic(df, topic).drop("record_key")

    validated_df = validate_scores(
        in_offset_order(records, output, "team_totals", decode_values)
    ).select(
        "topic",
        *RECORD_KEY,
        F.col("record_time").alias("event_time"),
        "status",
        "team",
        "score",
    )
    return [
        output.each_batch(
            validated_df,
            "team_totals",
            process_batch,
            settings=ALLOW_DUPLICATE_KEYS_CONF,
        )
    ]


def kafka_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores topic's hourly team totals with on-time, late and expired record counts."""
    output = replay(spark, KAFKA_RECORDS, data_dir, start_topic_scoring)
    return partition_totals_table(output).read()
