SELECT start AS window_start, team_name, count(*) AS event_count, sum(score)::BIGINT AS total_score
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) - to_minutes(10 * unnest(range(6)))
                  AS start
    FROM complete_events
)
WHERE received_at < start + INTERVAL 1 HOUR
GROUP BY start, team_name
