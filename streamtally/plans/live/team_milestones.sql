SELECT team, message_id,
       sum(score) OVER (
           PARTITION BY team ORDER BY publish_time, message_id ROWS UNBOUNDED PRECEDING
       )::BIGINT AS total_score
FROM message_events
QUALIFY total_score // 5000 > (total_score - score) // 5000
