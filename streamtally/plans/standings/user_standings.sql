SELECT user_name, total_score, rank() OVER (ORDER BY total_score DESC) AS user_rank,
       min(total_score) OVER (
           ORDER BY total_score RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
       ) - total_score AS points_behind,
       (rank() OVER (ORDER BY total_score) - 1) / count(*) OVER () AS share_below
FROM (SELECT user_name, sum(score)::BIGINT AS total_score FROM complete_events GROUP BY ALL)
