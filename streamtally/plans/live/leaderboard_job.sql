SELECT 'team' AS board, team AS name, window_start, sum(score)::BIGINT AS total_score,
       if(max(publish_time) >= window_start + INTERVAL 1 HOUR, 'LATE', 'ON_TIME') AS timing
FROM message_events
WHERE publish_time < window_start + INTERVAL 180 MINUTE
GROUP BY team, window_start
UNION ALL
SELECT 'user', "user", NULL, sum(score)::BIGINT, NULL FROM message_events GROUP BY "user"
