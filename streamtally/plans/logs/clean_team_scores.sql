WITH unflagged AS (
    SELECT window_start, "user"
    FROM period_events
    GROUP BY window_start, "user"
    WINDOW same_hour AS (PARTITION BY window_start)
    QUALIFY 2 * sum(score) * count(*) OVER same_hour <= 5 * sum(sum(score)) OVER same_hour
)
SELECT window_start, team, sum(score)::BIGINT AS total_score
FROM period_events JOIN unflagged USING (window_start, "user")
GROUP BY ALL
