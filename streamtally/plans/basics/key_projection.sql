SELECT team, score FROM log_events
