WITH RECURSIVE firings AS (
    SELECT user_name, min(received_at) + INTERVAL 10 MINUTE AS fired_at
    FROM complete_events
    GROUP BY user_name
    UNION ALL
    SELECT user_name, min(received_at) + INTERVAL 10 MINUTE
    FROM firings JOIN complete_events USING (user_name)
    WHERE received_at >= fired_at
    GROUP BY user_name
)
SELECT user_name, fired_at, sum(score)::BIGINT AS total_score
FROM firings JOIN complete_events USING (user_name)
WHERE received_at < fired_at
GROUP BY ALL
