SELECT *, if(team_total > 0, total_score / team_total, NULL) AS share
FROM (
    SELECT team_name, user_name,
           row_number() OVER (PARTITION BY team_name ORDER BY sum(score) DESC, user_name)::INTEGER
               AS place,
           sum(score)::BIGINT AS total_score,
           sum(sum(score)) OVER (PARTITION BY team_name)::BIGINT AS team_total
    FROM complete_events
    GROUP BY team_name, user_name
)
WHERE place <= 3
