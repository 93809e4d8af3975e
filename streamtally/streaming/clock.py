"""The arrival-time watermark that streaming jobs use to close windows and fire timers.

It tracks the arrival time of valid rows rather than their event time, so neither device clock
skew nor a malformed message can expire a window. Times are in epoch microseconds.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from streamtally.functions.times import MICROSECOND

# Columns of each branch's input stream. Once a micro-batch contains a watermark value, no later
# row has an arrival time before it. Rows that are not accepted only advance the watermark.
CLOCK = "source_clock"
ARRIVED_AT = "arrived_at"
IS_ACCEPTED = "is_taken"
# Initial watermark, centuries before any real arrival time.
MIN_CLOCK_TIME = -(2**53)


@dataclass
class Clock:
    """Tracks the watermark (``time``) and the latest arrival per source partition (``lanes``)."""

    time: int = MIN_CLOCK_TIME
    lanes: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._heard = dict.fromkeys(self.lanes, time.monotonic())

    def follow(
        self,
        latest_arrivals: Mapping[str, int],
        max_out_of_orderness: timedelta,
        patience: timedelta,
    ) -> None:
        """Advance the watermark to ``max_out_of_orderness`` behind the slowest active partition.

        Partitions idle for longer than ``patience``, measured in real time, are ignored.
        """
        now = time.monotonic()
        for partition, arrival_time in latest_arrivals.items():
            self.lanes[partition] = max(
                arrival_time, self.lanes.get(partition, MIN_CLOCK_TIME)
            )
            self._heard[partition] = now
        idle_timeout = patience.total_seconds()
        if active_arrivals := [
            ts
            for partition, ts in self.lanes.items()
            if now - self._heard[partition] <= idle_timeout
        ]:
            self.reach(min(active_arrivals) - max_out_of_orderness // MICROSECOND)

    def reach(self, timestamp: int) -> None:
        self.time = max(self.time, timestamp)
