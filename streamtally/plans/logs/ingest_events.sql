SELECT line_id, "user", team, score, timestamp_ms FROM log_events
