-- The well-formed log lines between the starts of 1970 and 2100 in Los Angeles.
SELECT *, date_trunc('hour', event_time) AS window_start
FROM (
    SELECT *, try(epoch_ms(timestamp_ms)) AS event_time
    FROM log_events
    WHERE timestamp_ms > 28800000 AND timestamp_ms < 4102473600000
)
