SELECT row_number() OVER (ORDER BY sum(score) DESC, user_name)::INTEGER AS place, user_name,
       sum(score)::BIGINT AS total_score
FROM complete_events
GROUP BY user_name
QUALIFY place <= 100
