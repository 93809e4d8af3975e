"""Kafka offset reports on consumer lag and partition integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.operators.totals import broadcast_if_small
from streamtally.sources.tables import KAFKA_RECORDS, OFFSET_COMMITS
from streamtally.workspace import materialize

PARTITION_KEY = ["topic", "partition_no"]
_MIN_OFFSET = -(2**63)


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each group's last committed ``next_offset`` per partition, even if it was a rewind."""
    latest_offset = F.max_by("next_offset", "commit_id").alias("next_offset")
    return commits.groupBy("group_name", *PARTITION_KEY).agg(latest_offset)


def kafka_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag for every partition of its topics.

    To avoid joining every record to every group, each partition is split into segments at the
    committed offsets. Records are counted once per segment, and a group's lag is the sum over
    the segments from its committed offset onward.
    """
    commits_df = materialize(get_latest_commits(OFFSET_COMMITS.read(spark, data_dir)))
    boundaries_df = commits_df.groupBy(*PARTITION_KEY).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    lower_bounds = F.filter("cuts", lambda boundary: boundary <= F.col("offset_no"))
    segment_start = F.coalesce(F.array_max(lower_bounds), F.lit(_MIN_OFFSET)).alias(
        "cut"
    )
    segments_df = materialize(
        KAFKA_RECORDS.read(spark, data_dir)
        .join(
            broadcast_if_small(boundaries_df, counting=commits_df),
            PARTITION_KEY,
            "left",
        )
        .groupBy(*PARTITION_KEY, segment_start)
        .agg(
            F.count("*").alias("records"),
            F.min("record_time").alias("oldest"),
            F.max("offset_no").alias("last"),
        )
    )
    partitions_df = segments_df.groupBy(*PARTITION_KEY).agg(
        F.max("last").alias("last_offset")
    )
    group_offsets_df = (
        commits_df.select("group_name", "topic")
        .distinct()
        .join(partitions_df, "topic")
        .join(commits_df, ["group_name", *PARTITION_KEY], "left")
        .withColumn("cut", F.coalesce("next_offset", F.lit(_MIN_OFFSET)))
    )
    unread_window = Window.partitionBy(*PARTITION_KEY).orderBy(F.desc("cut"))
    return (
        group_offsets_df.unionByName(segments_df, allowMissingColumns=True)
        .select(
            "group_name",
            *PARTITION_KEY,
            "next_offset",
            "last_offset",
            F.coalesce(F.sum("records").over(unread_window), F.lit(0)).alias(
                "unread_records"
            ),
            F.min("oldest").over(unread_window).alias("oldest_unread_time"),
        )
        .where(F.col("group_name").isNotNull())
    )


def kafka_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offset gaps, resent records and out-of-order records per partition.

    A record is resent if an earlier record has the same timestamp, key and value. It is out of
    order if an earlier record has a later timestamp.
    """
    records_df = KAFKA_RECORDS.read(spark, data_dir)
    offset = F.col("offset_no")
    record_time = F.col("record_time")
    ordered_df = with_preceding_aggregates(
        records_df.select(*PARTITION_KEY, offset, record_time),
        PARTITION_KEY,
        [offset],
        maxima={"offset_before": offset, "latest_before": record_time},
    )
    stats_df = ordered_df.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("record_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.count_if(offset > F.col("offset_before") + 1).alias("gap_count"),
        F.count_if(record_time < F.col("latest_before")).alias("out_of_order"),
    )
    distinct_counts_df = (
        records_df.drop("offset_no").distinct().groupBy(*PARTITION_KEY).count()
    )
    return stats_df.join(distinct_counts_df, PARTITION_KEY).select(
        *PARTITION_KEY,
        "record_count",
        "first_offset",
        "last_offset",
        "gap_count",
        (F.col("record_count") - F.col("count")).alias("resent_records"),
        "out_of_order",
    )


def kafka_commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits that rewound a consumer group, with the number of offsets rewound.

    A group reprocesses records after a rewind, so its later output may contain duplicates.
    """
    commits_df = with_preceding_aggregates(
        OFFSET_COMMITS.read(spark, data_dir),
        ["group_name", *PARTITION_KEY],
        [F.col("commit_id")],
        previous={"offset_before": F.col("next_offset")},
    )
    deltas_df = commits_df.withColumn(
        "offsets_back", F.col("offset_before") - F.col("next_offset")
    )
    return deltas_df.where(F.col("offsets_back") > 0).drop("offset_before")
