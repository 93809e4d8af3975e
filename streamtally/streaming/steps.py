"""Stateful micro-batch processing with table-backed state.

Spark's per-key state functions cannot follow an aggregation, so they send every row of a hot key
to one Python task. Jobs that depend on arrival order instead run each micro-batch as a batch job,
which can pre-aggregate and split keys, and save pending work in a state table for the next batch.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.streaming.clock import ARRIVED_AT, CLOCK, MIN_CLOCK_TIME, IS_ACCEPTED
from streamtally.streaming.intake import Branch
from streamtally.streaming.output import LiveOutput
from streamtally.workspace import cached


@dataclass(frozen=True)
class MicroBatch:
    """Input and state of a micro-batch. Both clocks and the ``at`` column are epoch microseconds."""

    batch_id: int
    rows: DataFrame
    carried: DataFrame
    previous_clock: int
    clock: int
    _cleanup: ExitStack

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the micro-batch completes."""
        return self._cleanup.enter_context(cached(df))


class StateUpdate(NamedTuple):
    """Output of an order-dependent operator for one micro-batch.

    ``totals`` aggregates the finalized rows, one row per key. A windowed job keeps the totals of
    open windows in its state, along with the ``waiting`` rows. All-time totals never expire, so
    they are upserted into a keyed table instead, after the ``results`` are committed.
    """

    results: DataFrame
    totals: DataFrame
    waiting: DataFrame


def build_stateful_branch(
    output: LiveOutput,
    name: str,
    state_schema: str,
    update_state: Callable[[MicroBatch], DataFrame],
    deadline: Column | None = None,
) -> Branch:
    """Build a branch that calls ``update_state`` per micro-batch and saves the returned state.

    ``update_state`` commits its results under the ``batch_id``. The state is written last, so
    an interrupted batch is retried on the same state and writes only the missing output.
    """
    state_table = output.snapshot_table(f"_state/{name}", state_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has(batch_id):
            return
        previous_clock = state_table.notes().get("clock", MIN_CLOCK_TIME)
        clock = batch_df.agg(
            F.greatest(F.max(F.unix_micros(CLOCK)), F.lit(previous_clock))
        ).first()[0]
        accepted_df = batch_df.where(IS_ACCEPTED).withColumn(
            "at", F.unix_micros(ARRIVED_AT)
        )
        with ExitStack() as cleanup:
            batch = MicroBatch(
                batch_id,
                accepted_df,
                state_table.read(),
                previous_clock,
                clock,
                cleanup,
            )
            state_table.replace(update_state(batch), batch_id, clock=clock)

    return Branch(
        name, lambda stream: output.each_batch(stream, name, process_batch), deadline
    )
