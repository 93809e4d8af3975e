WITH batch AS (
    SELECT window_start, team, sum(score)::BIGINT AS batch_total FROM period_events GROUP BY ALL
), live AS (
    SELECT window_start, team, sum(score)::BIGINT AS live_total
    FROM message_events
    WHERE publish_time < window_start + INTERVAL 180 MINUTE
    GROUP BY ALL
)
SELECT window_start, team, batch_total, live_total
FROM batch FULL JOIN live USING (window_start, team)
WHERE batch_total IS DISTINCT FROM live_total
