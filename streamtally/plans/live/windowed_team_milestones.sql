SELECT event_id, team_name, sprint AS window_start,
       sum(score) OVER (PARTITION BY team_name, sprint ORDER BY received_at, event_id)::BIGINT
           AS total_score
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS sprint FROM complete_events)
WHERE received_at < sprint + INTERVAL 5 MINUTE
QUALIFY total_score // 100 > (total_score - score) // 100
