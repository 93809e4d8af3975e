SELECT "user", team, score, timestamp_ms, event_time FROM period_events
