SELECT team_name, count(*) FILTER (copy_no > 1) AS resent_events, sum(score)::BIGINT AS total_score,
       (sum(score) FILTER (copy_no = 1))::BIGINT AS total_without_resent
FROM (
    SELECT *, row_number() OVER (PARTITION BY team_name, user_name, event_time, score) AS copy_no
    FROM complete_events
)
GROUP BY team_name
