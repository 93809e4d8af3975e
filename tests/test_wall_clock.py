"""Test that windows sharing a state bucket have independent processing-time timers."""

from __future__ import annotations

from unittest.mock import Mock

import pandas as pd

from streamtally.streaming.wall_clock_tasks import SUM_COLUMNS, WindowStateProcessor


def test_new_data_for_one_window_does_not_affect_other_window_timers():
    processor = WindowStateProcessor(
        size=1000, lateness=1000, early_delay=50, late_delay=100, recheck=500
    )
    state = Mock(exists=False)
    state.getCurrentWatermarkMs.return_value = 0
    state.update = lambda value: state.configure_mock(exists=True, get=value)

    def process_batch(now_ms: int, **scores: int) -> tuple[list, int]:
        state.getCurrentProcessingTimeMs.return_value = now_ms
        rows = [(key, 0, 1, score, 0, 0, 1) for key, score in scores.items()]
        input_pdf = pd.DataFrame(rows, columns=["key", "start", *SUM_COLUMNS, "clock"])
        output_pdfs = list(processor.update((0,), [input_pdf], state))
        firings = [row for pdf in output_pdfs for row in pdf.itertuples()]
        (timeout_ms,) = state.setTimeoutDuration.call_args.args
        return [(row.key, row.timing, row.total_score) for row in firings], timeout_ms

    assert process_batch(100, red=1) == ([], 50)
    assert process_batch(130, blue=2) == ([], 20)
    assert process_batch(160, blue=3) == ([("red", "EARLY", 1)], 20)
    assert process_batch(190) == ([("blue", "EARLY", 5)], 470)
