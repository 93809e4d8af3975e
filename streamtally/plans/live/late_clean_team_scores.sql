WITH views AS (
    SELECT * FROM (SELECT *, unnest([60, 180]) AS minutes FROM complete_events)
    WHERE received_at < window_start + to_minutes(minutes)
), unflagged AS (
    SELECT minutes, window_start, user_name
    FROM views
    GROUP BY minutes, window_start, user_name
    WINDOW same_view AS (PARTITION BY minutes, window_start)
    QUALIFY 2 * sum(score) * count(*) OVER same_view <= 5 * sum(sum(score)) OVER same_view
)
SELECT window_start, team_name,
       (sum(score) FILTER (minutes = 60))::BIGINT AS on_time_total,
       (sum(score) FILTER (minutes = 180))::BIGINT AS final_total
FROM views JOIN unflagged USING (minutes, window_start, user_name)
GROUP BY window_start, team_name
