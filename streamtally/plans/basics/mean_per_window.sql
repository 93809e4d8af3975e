SELECT window_start, avg(score) AS mean_score FROM complete_events GROUP BY ALL
