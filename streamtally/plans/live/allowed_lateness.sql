SELECT team_name, window_start, sum(score)::BIGINT AS total_score, count(*) AS event_count,
       count(*) FILTER (received_at >= window_start + INTERVAL 1 HOUR) AS late_events
FROM complete_events
WHERE received_at < window_start + INTERVAL 180 MINUTE
GROUP BY team_name, window_start
