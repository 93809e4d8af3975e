-- The well-formed log lines.
SELECT line_id, "user", team, score, timestamp_ms
FROM log_fields
WHERE score IS NOT NULL AND timestamp_ms IS NOT NULL
