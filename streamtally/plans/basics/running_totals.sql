WITH RECURSIVE firings AS (
    SELECT "user", min(publish_time) + INTERVAL 10 MINUTE AS fired_at
    FROM message_events
    GROUP BY "user"
    UNION ALL
    SELECT "user", min(publish_time) + INTERVAL 10 MINUTE
    FROM firings JOIN message_events USING ("user")
    WHERE publish_time >= fired_at
    GROUP BY "user"
)
SELECT "user", fired_at, sum(score)::BIGINT AS total_score
FROM firings JOIN message_events USING ("user")
WHERE publish_time < fired_at
GROUP BY ALL
