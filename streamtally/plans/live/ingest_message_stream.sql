SELECT message_id, publish_time, "user", team, score, timestamp_ms AS payload_ms, event_time
FROM message_events
