WITH on_time AS (
    SELECT * FROM message_events WHERE publish_time < window_start + INTERVAL 1 HOUR
), unflagged AS (
    SELECT window_start, "user"
    FROM on_time
    GROUP BY window_start, "user"
    WINDOW same_hour AS (PARTITION BY window_start)
    QUALIFY 2 * sum(score) * count(*) OVER same_hour <= 5 * sum(sum(score)) OVER same_hour
), marked AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY "user" ORDER BY ms) >= 300000 AS opens
    FROM (
        SELECT "user", epoch_ms(event_time) AS ms
        FROM message_events
        WHERE publish_time < event_time + INTERVAL 5 MINUTE
    )
), sessions AS (
    SELECT min(ms) AS start_ms, max(ms) + 300000 AS end_ms
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY "user" ORDER BY ms) AS number
        FROM marked
    )
    GROUP BY "user", number
)
SELECT 'team' AS kind, window_start, team, sum(score)::BIGINT AS total_score,
       NULL::DOUBLE AS mean_duration
FROM on_time JOIN unflagged USING (window_start, "user")
GROUP BY window_start, team
UNION ALL
SELECT 'sessions', epoch_ms((end_ms - 1) // 1800000 * 1800000) AS half_hour, NULL, NULL,
       avg((end_ms - start_ms) // 60000)
FROM sessions
GROUP BY half_hour
