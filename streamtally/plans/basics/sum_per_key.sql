SELECT team_name, sum(score)::BIGINT AS total_score FROM complete_events GROUP BY ALL
