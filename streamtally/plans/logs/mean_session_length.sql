WITH marked AS (
    SELECT "user", timestamp_ms AS ms,
           timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY "user" ORDER BY timestamp_ms)
               >= 300000 AS opens
    FROM period_events
), sessions AS (
    SELECT min(ms) AS start_ms, max(ms) + 300000 AS end_ms
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY "user" ORDER BY ms) AS number
        FROM marked
    )
    GROUP BY "user", number
)
SELECT epoch_ms((end_ms - 1) // 1800000 * 1800000) AS window_start, count(*) AS session_count,
       avg((end_ms - start_ms) // 60000) AS mean_duration
FROM sessions
GROUP BY window_start
