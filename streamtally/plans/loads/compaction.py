"""Compact the leaderboard's append-only log to its current totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.sinks.tables import save_snapshot
from streamtally.sources.tables import TEAM_SCORE_LOG
from streamtally.workspace import new_folder

TIMINGS = ["EARLY", "ON_TIME", "LATE"]


def run_compaction(score_log: DataFrame, path: str) -> DataFrame:
    """Write the latest row for each team and window to ``path``, and return the saved snapshot.

    Ties on processing time are broken by timing, then by total. The source log is not modified.
    """
    timing_rank = F.array_position(F.lit(TIMINGS), F.col("timing")).alias("stage")
    version = F.struct("processing_time", timing_rank, "total_score", "timing")
    keys = ["team_name", "window_start"]
    latest_df = (
        score_log.where(F.col("timing").isin(TIMINGS))
        .distinct()
        .groupBy(*keys)
        .agg(F.max(version).alias("last"), F.count("*").alias("version_count"))
        .select(
            *keys,
            "last.total_score",
            "last.timing",
            "last.processing_time",
            "version_count",
        )
    )
    return save_snapshot(latest_df, path)


def latest_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current total for each team and hour in the leaderboard log."""
    score_log = TEAM_SCORE_LOG.read(spark, data_dir)
    return run_compaction(score_log, new_folder(spark, "latest_team_scores"))
