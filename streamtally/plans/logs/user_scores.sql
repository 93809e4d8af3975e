SELECT *, 'total_score: ' || total_score || ', user: ' || "user" AS output_line
FROM (SELECT "user", sum(score)::BIGINT AS total_score FROM log_events GROUP BY ALL)
