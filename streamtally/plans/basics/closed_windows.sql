SELECT window_start, team_name, count(*) AS event_count, sum(score)::BIGINT AS total_score
FROM complete_events
WHERE received_at < window_start + INTERVAL 1 HOUR
GROUP BY ALL
