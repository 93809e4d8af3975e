"""Executor-side helpers that follow a chain of timers through sorted arrivals.

``at`` is a row's arrival time, and ``due`` is the deadline of the timer it sets if none is pending.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def fold_into_panes(
    keys: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each arrival that sets a timer, with the total score received before it fires.

    Rows must be sorted by key and ``at``. Only the last open pane is buffered between batches.
    """
    open_pane = None
    for batch in batches:
        rows = batch if open_pane is None else pa.concat_batches([open_pane, batch])
        if not rows.num_rows:
            continue
        arrival_times = rows["at"].to_numpy().tolist()
        due_times = rows["due"].to_numpy().tolist()
        pane_starts, index = [], 0
        for key_end in _find_key_end_offsets(rows, keys):
            while index < key_end:
                pane_starts.append(index)
                index = bisect_left(arrival_times, due_times[index], index + 1, key_end)
        scores = np.add.reduceat(rows["score"].to_numpy(), pane_starts)
        panes = _replace_column(rows.take(pane_starts), "score", scores)
        open_pane = panes.slice(len(pane_starts) - 1)
        yield panes.slice(0, len(pane_starts) - 1)
    if open_pane is not None:
        yield open_pane


def shortcuts_through(stretch: pa.Table) -> pa.Table:
    """Summarize one key's time bucket as the possible entry points and their final timers.

    A timer chain enters at one of the first arrivals, up to one delay into the bucket. Each entry
    point's ``due`` is replaced by the last timer its chain sets in the bucket. Consecutive entry
    points with the same final timer are deduplicated to the latest, since a chain resumes at the
    first arrival at or after its pending deadline.
    """
    rows = stretch.sort_by("at")
    due_times = rows["due"].to_numpy()
    next_starts = np.searchsorted(rows["at"].to_numpy(), due_times)
    pane_starts = np.arange(min(next_starts[0] + 1, len(rows)))
    while (has_next := next_starts[pane_starts] < len(rows)).any():
        pane_starts[has_next] = next_starts[pane_starts[has_next]]
    final_due_times = due_times[pane_starts]
    entry_indices = np.flatnonzero(
        np.append(final_due_times[1:] != final_due_times[:-1], True)
    )
    return _replace_column(
        rows.take(entry_indices), "due", final_due_times[entry_indices]
    )


def _find_key_end_offsets(rows: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    key_changed = np.zeros(rows.num_rows - 1, dtype=bool)
    for key in keys:
        key_changed |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return [*(np.flatnonzero(key_changed) + 1).tolist(), rows.num_rows]


def _replace_column(rows: pa.Table | pa.RecordBatch, name: str, values: np.ndarray):
    index = rows.schema.get_field_index(name)
    return rows.set_column(index, rows.schema.field(index), pa.array(values))
