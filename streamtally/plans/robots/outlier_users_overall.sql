SELECT user_name, sum(score)::BIGINT AS total_score, avg(sum(score)) OVER () AS mean_user_total
FROM game_events
WHERE user_name IS NOT NULL AND score IS NOT NULL
GROUP BY user_name
QUALIFY 2 * sum(score) * count(*) OVER () > 5 * sum(sum(score)) OVER ()
