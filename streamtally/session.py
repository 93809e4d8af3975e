"""SparkSession creation and configuration helpers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Spark's default, INT96, has no column statistics, which prevents data skipping on time filters.
PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def build_session(
    app_name: str = "streamtally",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a UTC session with the web UI disabled. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **PARQUET_TIMESTAMP_CONF,
        # Streaming jobs build and compile the same plans in every micro-batch.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(extra_conf or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the core count.

    A cluster may still be scaling up, so its fallback is never less than Spark's default.
    """
    if configured_partitions := spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        return int(configured_partitions)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_single_machine(spark)
        else max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count to use when Spark cannot coalesce partitions, as in stateful streaming.

    Each task has a fixed overhead, so in local mode the count is capped at the number of cores.
    """
    num_partitions = get_shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_single_machine(spark)
        else num_partitions
    )


def pickle_by_value(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
