"""Executor-side helpers for window totals refreshed by processing-time timers.

All times are epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

SUM_COLUMNS = ("on_time_events", "on_time_score", "late_events", "late_score")
_PARTIAL_COLUMNS = ("key", "start", *SUM_COLUMNS, "clock")
# A bucket's state is a set of parallel arrays with one element per open window.
STATE_SCHEMA = (
    "key array<string>, start array<bigint>, total array<bigint>, panes array<int>, "
    "owes_on_time array<boolean>, refresh_at array<bigint>, held array<bigint>, "
    "wake_at array<bigint>"
)
FIRING_COLUMNS = {
    "key": "string",
    "start": "bigint",
    "pane_index": "int",
    "fired_at": "bigint",
    "timing": "string",
    "total_score": "bigint",
}
FIRING_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIRING_COLUMNS.items()
)


def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per key and window before the shuffle."""
    aggregations = [*((name, "sum") for name in SUM_COLUMNS), ("clock", "max")]
    for batch in batches:
        aggregated = (
            pa.Table.from_batches([batch])
            .group_by(["key", "start"])
            .aggregate(aggregations)
        )
        renames = {f"{name}_{agg_func}": name for name, agg_func in aggregations}
        yield from aggregated.rename_columns(renames).select(
            batch.schema.names
        ).to_batches()


@dataclass
class WindowState:
    """State for one key and window, with fields in ``STATE_SCHEMA`` order."""

    total: int = 0
    panes: int = 0
    owes_on_time: bool = False
    refresh_at: int | None = None
    # Late scores are buffered outside the total until the ON_TIME row is emitted.
    held: int | None = None
    # When to recheck the window if it receives no new data.
    wake_at: int = 0


@dataclass(frozen=True)
class WindowStateProcessor:
    """State update function for one bucket of keys and windows."""

    size: int
    lateness: int
    early_delay: int
    late_delay: int
    recheck: int

    def update(
        self, _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Process the bucket's windows that have new data or an expired timer."""
        now = state.getCurrentProcessingTimeMs()
        watermark = state.getCurrentWatermarkMs()
        stored_rows = zip(*state.get) if state.exists else ()
        windows = {
            (key, start): WindowState(*fields) for key, start, *fields in stored_rows
        }
        clocks = {
            window_key: watermark
            for window_key, window in windows.items()
            if window.wake_at <= now
        }
        for pdf in pdfs:
            for key, start, *sums, clock in zip(
                *(pdf[name].tolist() for name in _PARTIAL_COLUMNS)
            ):
                if key is None:
                    continue
                window_key, end = (key, start), start + self.size
                if window_key not in windows:
                    windows[window_key] = WindowState()
                clocks[window_key] = max(clocks.get(window_key, watermark), clock)
                if watermark < end + self.lateness:
                    self._add(
                        windows[window_key], sums, now, has_ended=watermark >= end
                    )

        firings = []
        for (key, start), clock in clocks.items():
            window, end = windows[key, start], start + self.size
            expired = clock >= end + self.lateness
            for timing in self._fire(window, now, clock >= end, expired):
                firings.append((key, start, window.panes, now, timing, window.total))
                window.panes += 1
            window.wake_at = min(
                now + self.recheck, window.refresh_at or now + self.recheck
            )
            if expired:
                del windows[key, start]
        if windows:
            updated_rows = (
                (*window_key, *vars(window).values())
                for window_key, window in windows.items()
            )
            state.update(tuple(map(list, zip(*updated_rows))))
            state.setTimeoutDuration(
                min(window.wake_at for window in windows.values()) - now
            )
        elif state.exists:
            state.remove()
        if firings:
            yield pd.DataFrame(firings, columns=list(FIRING_COLUMNS))

    def _add(
        self, window: WindowState, sums: list[int], now: int, has_ended: bool
    ) -> None:
        """Add partial sums to a window. After it ends, even scores published on time are late."""
        on_time_events, on_time_score, late_events, late_score = sums
        if has_ended:
            window.held = (window.held or 0) + on_time_score + late_score
            return
        if on_time_events:
            window.total += on_time_score
            window.owes_on_time = True
            window.refresh_at = window.refresh_at or now + self.early_delay
        if late_events:
            window.held = (window.held or 0) + late_score

    def _fire(
        self, window: WindowState, now: int, has_ended: bool, expired: bool
    ) -> Iterator[str]:
        """Yield the timing label of each due firing, updating ``window.total`` beforehand."""
        if has_ended and window.owes_on_time:
            window.owes_on_time, window.refresh_at = False, None
            yield "ON_TIME"
        if has_ended and window.held is not None:
            window.total, window.held = window.total + window.held, None
            window.refresh_at = window.refresh_at or now + self.late_delay
        if window.refresh_at is not None and (now >= window.refresh_at or expired):
            window.refresh_at = None
            yield "LATE" if has_ended else "EARLY"
