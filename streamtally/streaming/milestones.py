"""Streaming detection of running-total milestones, in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.milestones import find_threshold_crossings
from streamtally.sinks.tables import KeyedTable
from streamtally.streaming.clock import MIN_CLOCK_TIME
from streamtally.streaming.steps import StateUpdate, MicroBatch

# State columns that follow the keys. A key's running total is stored as an event at MIN_CLOCK_TIME.
MILESTONE_STATE_SCHEMA = "at bigint, sequence bigint, score bigint"


def advance_milestones(
    batch: MicroBatch,
    events: DataFrame,
    keys: Sequence[str],
    threshold: int,
    totals_table: KeyedTable | None = None,
) -> StateUpdate:
    """Return the milestones finalized by the micro-batch's clock, along with the updated state.

    ``events`` has the keys, the arrival time ``at``, a tie-breaking ``sequence`` number, and the
    ``score``. Events the clock has not passed stay pending, since an earlier one may still arrive.
    Previous totals come from ``totals_table`` if given, otherwise from the previous batch's state.
    """
    arrived_at = F.col("at")
    # Redelivered events tie on `at` and `sequence`; the row ID lets them span several tasks.
    combined_df = batch.cache(
        events.unionByName(batch.carried).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    ready_df = combined_df.where(arrived_at < batch.clock)
    if totals_table is not None and totals_table.commits():
        previous_totals_df = batch.cache(
            totals_table.read(matching=ready_df.select(*keys).distinct())
        )
        ready_df = ready_df.unionByName(previous_totals_df.withColumn("_row", F.lit(0)))
    crossings_df = find_threshold_crossings(
        ready_df, keys, [arrived_at, F.col("sequence"), F.col("_row")], threshold
    )
    totals_df = ready_df.groupBy(*keys).agg(
        F.lit(MIN_CLOCK_TIME).alias("at"),
        F.max("sequence").alias("sequence"),
        F.sum("score").alias("score"),
    )
    return StateUpdate(
        crossings_df.where(arrived_at > MIN_CLOCK_TIME),
        totals_df,
        combined_df.where(arrived_at >= batch.clock).drop("_row"),
    )
