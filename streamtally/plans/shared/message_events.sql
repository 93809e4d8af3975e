-- The game messages with a well-formed payload and a usable time attribute.
SELECT *, date_trunc('hour', event_time) AS window_start
FROM payload_events
WHERE event_time IS NOT NULL
