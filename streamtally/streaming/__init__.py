"""Building blocks for streaming jobs: watermarks, window finalization, timers and state."""
