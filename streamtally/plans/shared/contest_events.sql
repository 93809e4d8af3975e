-- The well-formed log lines of the contest, during which the clocks go back.
SELECT "user", team, score, timestamp_ms
FROM log_events
WHERE timestamp_ms > epoch_ms(TIMESTAMPTZ '2024-11-02 16:10:00-07')
  AND timestamp_ms < epoch_ms(TIMESTAMPTZ '2024-11-03 16:10:00-08')
