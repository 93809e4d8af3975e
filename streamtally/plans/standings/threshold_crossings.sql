SELECT event_id, team_name, user_name, event_time,
       sum(score) OVER (PARTITION BY team_name ORDER BY event_time, event_id)::BIGINT AS total_score
FROM complete_events
QUALIFY total_score // 5000 > (total_score - score) // 5000
