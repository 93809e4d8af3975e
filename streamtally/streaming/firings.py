"""Cumulative totals emitted a fixed delay after new data, driven by the arrival-time watermark.

An incoming row sets a timer for its key unless one is already pending. The rows covered by one
timer form a pane, and the key's running total is emitted when the timer fires. Timers use
recorded arrival times, so a replay produces the same log as the live run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.times import HOUR, to_micros
from streamtally.operators.timers import aggregate_into_panes
from streamtally.operators.totals import aggregate_by_key, with_window_start
from streamtally.sinks.tables import KeyedTable
from streamtally.streaming.intake import Branch
from streamtally.streaming.output import LiveOutput
from streamtally.streaming.steps import StateUpdate, MicroBatch, build_stateful_branch
from streamtally.streaming.windows import ALLOWED_LATENESS, NO_LATENESS, window_expiry

# Default delays between new data and emitting an early, late or all-time total.
EARLY_DELAY = timedelta(minutes=5)
LATE_DELAY = timedelta(minutes=10)
REFRESH_DELAY = timedelta(minutes=10)

# Non-key state columns. A row with ``fired`` > 0 aggregates that many emitted panes; any other
# row is a pending pane or an input row ahead of the watermark.
FIRING_STATE_SCHEMA = "at bigint, score bigint, fired bigint"

# Callback that commits a micro-batch's firings under its batch ID.
Emit = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class WindowTiming:
    """Size, allowed lateness and trigger delays for a tumbling window."""

    size: timedelta = HOUR
    lateness: timedelta = ALLOWED_LATENESS
    early_delay: timedelta = EARLY_DELAY
    late_delay: timedelta = LATE_DELAY

    def __post_init__(self) -> None:
        if min(self.size, self.early_delay, self.late_delay) <= timedelta(0):
            raise ValueError("the window size and both delays must be positive")
        if self.lateness < NO_LATENESS:
            raise ValueError("the allowed lateness cannot be negative")


def build_window_firing_branch(
    output: LiveOutput, name: str, key: str, timing: WindowTiming, emit: Emit
) -> Branch:
    """Build a branch that emits EARLY, ON_TIME and LATE totals per ``key`` and window."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        firings_df, state_df = advance_window_totals(batch, key, timing)
        emit(firings_df, batch.batch_id)
        return state_df

    state_schema = f"{key} string, window_start timestamp, {FIRING_STATE_SCHEMA}"
    return build_stateful_branch(
        output,
        name,
        state_schema,
        process_batch,
        window_expiry(timing.size, timing.lateness),
    )


def build_running_firing_branch(
    output: LiveOutput, name: str, key: str, delay: timedelta, emit: Emit
) -> Branch:
    """Build a branch that emits the all-time total per ``key``, ``delay`` after new data arrives."""
    state_schema = f"{key} string, {FIRING_STATE_SCHEMA}"
    totals_table = output.keyed_table(f"_state/{name}_totals", state_schema, [key])

    def process_batch(batch: MicroBatch) -> DataFrame:
        state_update = advance_running_totals(batch, totals_table, delay)
        emit(state_update.results.drop("pane_index"), batch.batch_id)
        totals_table.upsert(state_update.totals, batch.batch_id)
        return state_update.waiting

    return build_stateful_branch(output, name, state_schema, process_batch)


def advance_running_totals(
    batch: MicroBatch, totals_table: KeyedTable, delay: timedelta
) -> StateUpdate:
    """Compute this micro-batch's firings and state for the all-time totals in ``totals_table``."""
    keys = totals_table.key
    input_df = batch.rows.select(*keys, "at", "score")
    panes_df = _build_panes(
        batch, input_df, keys, F.col("at") + to_micros(delay), delay
    )
    if totals_table.commits():
        firing_keys_df = panes_df.where(F.col("due") <= batch.clock).select(*keys)
        previous_totals_df = batch.cache(totals_table.read(matching=firing_keys_df))
        panes_df = panes_df.unionByName(
            previous_totals_df.withColumn("due", F.col("at"))
        )
    return _fire(batch, panes_df, keys)


def advance_window_totals(
    batch: MicroBatch, key: str, timing: WindowTiming
) -> tuple[DataFrame, DataFrame]:
    """Return the EARLY, ON_TIME and LATE firings due in this micro-batch, and the updated state.

    An early timer due after the window ends is replaced by the ON_TIME firing. A late timer fires
    no later than the window's expiry. State for expired windows is evicted.
    """
    keys = [key, "window_start"]
    arrived_at = F.col("at")
    window_end = F.unix_micros("window_start") + to_micros(timing.size)
    expires_at = F.unix_micros("window_start") + to_micros(
        timing.size + timing.lateness
    )
    input_df = with_window_start(batch.rows, timing.size).select(*keys, "at", "score")
    due_at = F.when(
        arrived_at < window_end,
        F.least(arrived_at + to_micros(timing.early_delay), window_end),
    ).otherwise(F.least(arrived_at + to_micros(timing.late_delay), expires_at))
    panes_df = _build_panes(
        batch, input_df, keys, due_at, max(timing.early_delay, timing.late_delay)
    )

    # Add an empty pane so that a window with data fires at its end even without new rows.
    ending_df = panes_df.where(
        (arrived_at < window_end)
        & (window_end > batch.previous_clock)
        & (window_end <= batch.clock)
    )
    on_time_df = ending_df.withColumns(
        {"due": window_end, "score": F.lit(0), "fired": F.lit(0)}
    )
    firings_df, totals_df, pending_df = _fire(
        batch, panes_df.unionByName(on_time_df), keys
    )

    fired_at = F.unix_micros("fired_at")
    timing_label = (
        F.when(fired_at < window_end, "EARLY")
        .when(fired_at == window_end, "ON_TIME")
        .otherwise("LATE")
    )
    state_df = totals_df.unionByName(pending_df).where(expires_at > batch.clock)
    return firings_df.withColumn("timing", timing_label), state_df


def _build_panes(
    batch: MicroBatch,
    input_df: DataFrame,
    keys: Sequence[str],
    due_at: Column,
    max_delay: timedelta,
) -> DataFrame:
    """Union input and state, add ``due`` and group unfired rows behind the watermark into panes."""
    combined_df = input_df.withColumn("fired", F.lit(0)).unionByName(batch.carried)
    scheduled_df = batch.cache(combined_df).withColumn("due", due_at)
    is_ready = (F.col("fired") == 0) & (F.col("at") < batch.clock)
    panes_df = batch.cache(
        aggregate_into_panes(
            scheduled_df.where(is_ready).drop("fired"), keys, max_delay
        )
    )
    return panes_df.withColumn("fired", F.lit(0)).unionByName(
        scheduled_df.where(~is_ready)
    )


def _fire(batch: MicroBatch, panes_df: DataFrame, keys: Sequence[str]) -> StateUpdate:
    """Fire the due panes and aggregate them into one state row per key for the next micro-batch."""
    is_due = F.col("due") <= batch.clock
    is_new = F.col("fired") == 0
    pane_count = F.greatest("fired", F.lit(1))
    # Each key has at most about one pane per delay interval, so its panes fit in a single task.
    partitioned_df = panes_df.where(is_due).repartition(*keys)
    measures = {"at": F.min, "score": F.sum, "fired": F.sum}
    # Caching preserves the partitioning, so the firings and totals share a single shuffle.
    due_panes_df = batch.cache(
        aggregate_by_key(partitioned_df, [*keys, "due"], measures)
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("due")
    firings_df = due_panes_df.select(
        *keys,
        "fired",
        (F.sum(pane_count).over(cumulative_window) - 1).cast("int").alias("pane_index"),
        F.timestamp_micros("due").alias("fired_at"),
        F.sum("score").over(cumulative_window).alias("total_score"),
    )
    totals_df = due_panes_df.groupBy(*keys).agg(
        F.min("at").alias("at"),
        F.sum("score").alias("score"),
        F.sum(pane_count).alias("fired"),
    )
    return StateUpdate(
        firings_df.where(is_new).drop("fired"),
        totals_df,
        panes_df.where(~is_due).drop("due"),
    )
