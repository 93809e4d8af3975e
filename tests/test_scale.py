"""Test query plan scalability: scans, shuffles and data skew handling."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.times import MICROSECOND
from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.operators.sessions import build_partial_sessions
from streamtally.operators.timers import aggregate_into_panes
from streamtally.operators.totals import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    with_group_totals,
)
from streamtally.plans.catalog import all_queries
from streamtally.session import get_parallelism
from tests.rows import collect_sorted_rows, settings

QUERIES = all_queries()
ROWS = 240_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture
def final_plan(capsys):
    def capture_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_final_plan


def create_skewed_df(spark) -> DataFrame:
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, -1).otherwise(row_id % 9999)
    return spark.range(ROWS, numPartitions=8).withColumn("key", key)


def largest_task_share(df: DataFrame, weight_col: str | None = None) -> float:
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.sum(weight_col or F.lit(1)), F.max(F.xxhash64(*df.columns))
    )
    return max(size for _, size, _ in collect_sorted_rows(partition_stats_df)) / ROWS


def test_running_sums_split_hot_key_with_ties_in_leading_sort_column(spark):
    order_by = [F.col("key"), F.col("id")]
    result_df = with_preceding_aggregates(
        create_skewed_df(spark), ["key"], order_by, sums={"before": F.lit(1)}
    )
    assert largest_task_share(result_df) < 0.15


def test_group_totals_split_hot_key(spark):
    skewed_df = create_skewed_df(spark).withColumn("size", F.lit(1))
    assert (
        largest_task_share(
            with_group_totals(skewed_df, ["key"], ["id"], {"size": F.sum})
        )
        < 0.15
    )


def test_pane_aggregation_splits_hot_key(spark):
    columns = ["key", "id AS at", "id + 100 AS due", "1L AS score"]
    arrivals_df = create_skewed_df(spark).selectExpr(*columns)
    assert (
        largest_task_share(
            aggregate_into_panes(arrivals_df, ["key"], 100 * MICROSECOND), "score"
        )
        < 0.15
    )


def test_partial_sessions_preaggregate_hot_user_to_one_row_per_gap_interval(spark):
    event_time = F.timestamp_millis(15 * F.col("id")).alias("event_time")
    events_df = spark.range(ROWS).select(F.lit("hot").alias("user"), event_time)
    assert build_partial_sessions(events_df, ["user"]).count() == 12


@pytest.mark.parametrize(("master", "tasks"), [("local[4]", 4), ("yarn", 16)])
def test_parallelism_is_capped_only_in_local_mode(spark, master, tasks):
    context = SimpleNamespace(master=master, defaultParallelism=4)
    assert (
        get_parallelism(SimpleNamespace(sparkContext=context, conf=spark.conf)) == tasks
    )


def test_broadcast_join_is_used_only_within_row_limit(spark, final_plan):
    for row_count, is_broadcast in ((10, True), (MAX_BROADCAST_ROWS + 1, False)):
        joined_df = spark.range(5).join(
            broadcast_if_small(spark.range(row_count)), "id"
        )
        assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("how", ["left_anti", "left_semi"])
def test_skew_join_splits_hot_key_when_flagged_users_exceed_broadcast_limit(spark, how):
    first_key = -1 if how == "left_semi" else 0
    flagged_df = broadcast_if_small(
        spark.range(first_key, MAX_BROADCAST_ROWS + 1).toDF("key")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    joined_df = create_skewed_df(spark).join(flagged_df, "key", how)
    with settings(spark, skew_join_conf):
        partition_ids = joined_df.select(
            "id", F.spark_partition_id().alias("task")
        ).toArrow()["task"]
    assert max(Counter(partition_ids.to_pylist()).values()) < 0.15 * ROWS


@pytest.mark.parametrize(
    "name",
    [
        "approx_vocabulary",
        "click_rate_outliers",
        "file_keywords",
        "hourly_activity",
        "lateness_tradeoff",
        "line_profile",
        "outlier_impact",
        "outlier_users_overall",
        "parse_error_counts",
        "score_rollup",
        "session_gap_sweep",
        "team_top_scorers",
        "top_words_by_language",
        "user_retention",
        "user_sessions",
    ],
)
def test_reports_scan_once_without_python_udfs_or_cross_joins(
    spark, small_tables, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, small_tables))
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)


@pytest.mark.parametrize(
    "name", ["file_keywords", "team_top_scorers", "top_words_by_language"]
)
def test_top_n_queries_apply_group_limit_before_shuffle(
    spark, small_tables, final_plan, name
):
    assert re.search(
        "WindowGroupLimit .* Partial", final_plan(QUERIES[name](spark, small_tables))
    )


def test_filters_and_projections_are_pushed_down_to_scan(
    spark, small_tables, final_plan
):
    plan = final_plan(QUERIES["outlier_users_overall"](spark, small_tables))
    assert "PushedFilters: [IsNotNull(user_name), IsNotNull(score)]" in plan
    assert "ReadSchema: struct<user_name:string,score:int>" in plan
