SELECT window_start, team, count(*) AS message_count, sum(score)::BIGINT AS total_score
FROM (SELECT DISTINCT * FROM message_events)
WHERE publish_time < window_start + INTERVAL 180 MINUTE
GROUP BY ALL
