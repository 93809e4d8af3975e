"""Text sinks that write sharded files, optionally partitioned by window."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.times import SECOND, format_time, shift
from streamtally.session import get_parallelism
from streamtally.storage import Location, draft_beside

# Full UTC timestamps keep window names unique across days and daylight saving transitions.
_BOUND_FORMAT = "yyyyMMdd'T'HHmmssX"


def write_lines(
    lines_df: DataFrame, output_dir: str, shards: int | None = None
) -> None:
    """Write the ``output_line`` column to ``output_dir``, in ``shards`` files if specified."""
    output_df = lines_df.select("output_line")
    if shards is not None:
        output_df = output_df.repartition(_validate_shards(shards))
    _publish(lines_df.sparkSession, output_df.write, output_dir)


def write_window_lines(
    lines_df: DataFrame,
    output_dir: str,
    window_size: timedelta,
    shards: int | None = None,
) -> None:
    """Write ``output_line`` to one ``window=<start>-<end>`` partition per ``window_start``."""
    writer = shard_by_window(lines_df, window_size, shards).write.partitionBy("window")
    _publish(lines_df.sparkSession, writer, output_dir)


def replace_window_lines(
    lines_df: DataFrame,
    output_dir: str,
    window_size: timedelta,
    shards: int | None = None,
) -> None:
    """Like ``write_window_lines``, but overwrite only the partitions present in ``lines_df``.

    Each partition is published by an atomic rename. Replaced partitions are kept as hidden backups.
    """
    target = Location(lines_df.sparkSession, output_dir)
    with draft_beside(target) as staging_dir:
        shard_by_window(lines_df, window_size, shards).write.partitionBy("window").text(
            str(staging_dir)
        )
        if not target.exists():
            staging_dir.rename(target)
            return
        for name in staging_dir.names():
            if name.startswith("window="):
                _replace_folder(staging_dir / name, target / name)
        staging_dir.discard()


def shard_by_window(
    lines_df: DataFrame, window_size: timedelta, shards: int | None
) -> DataFrame:
    """Derive the ``window`` column and repartition each window into at most ``shards`` partitions.

    If ``shards`` is ``None``, Spark chooses a count for each window based on its data volume.
    """
    if window_size % SECOND:
        raise ValueError("windows of text output must be whole seconds long")
    bounds = (F.col("window_start"), shift("window_start", window_size))
    window_name = F.concat_ws(
        "-", *(format_time(bound, "UTC", _BOUND_FORMAT) for bound in bounds)
    )
    windowed_df = lines_df.select(window_name.alias("window"), "output_line")
    if shards is None:
        return windowed_df.hint("rebalance", "window")
    shard = F.pmod(F.xxhash64("output_line"), F.lit(_validate_shards(shards)))
    return windowed_df.repartition(
        get_parallelism(lines_df.sparkSession), "window", shard
    )


def read_output_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read text output back as rows of ``output_line``."""
    return spark.read.text(output_dir).select(F.col("value").alias("output_line"))


def read_window_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read windowed output back as ``(window_start, output_line)``."""
    lines_df = spark.read.text(output_dir)
    # Empty output has no partition directories, so the partition column is missing.
    window_name = F.col("window") if "window" in lines_df.columns else F.lit(None)
    start = F.to_timestamp(F.substring_index(window_name, "-", 1), _BOUND_FORMAT)
    return lines_df.select(
        start.alias("window_start"), F.col("value").alias("output_line")
    )


def _validate_shards(shards: int) -> int:
    if shards < 1:
        raise ValueError(f"the shard count must be positive, got {shards}")
    return shards


def _publish(spark: SparkSession, writer: DataFrameWriter, output_dir: str) -> None:
    """Write to a staging directory, then rename it to ``output_dir``.

    The previous run's output stays readable until then and is kept as ``_<name>.replaced-<time>``.
    Raises ``FileExistsError`` if ``output_dir`` is non-empty and has no ``_SUCCESS`` marker.
    """
    target = Location(spark, output_dir)
    if target.names() and not (target / "_SUCCESS").exists():
        raise FileExistsError(
            f"{output_dir} exists and is not the output of a finished job"
        )
    with draft_beside(target) as staging_dir:
        writer.text(str(staging_dir))
        _replace_folder(staging_dir, target)


def _replace_folder(folder: Location, target: Location) -> None:
    if target.exists():
        target.rename(
            target.sibling(
                f"_{target.name.replace('=', '-')}.replaced-{time.time_ns()}"
            )
        )
    folder.rename(target)
