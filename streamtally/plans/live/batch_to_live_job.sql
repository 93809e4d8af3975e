SELECT "user", sum(seeded)::BIGINT AS seeded_score, sum(streamed)::BIGINT AS streamed_score,
       sum(seeded + streamed)::BIGINT AS total_score
FROM (
    SELECT "user", score AS seeded, 0 AS streamed FROM log_events WHERE timestamp_ms < 1730678400000
    UNION ALL
    SELECT "user", 0, score FROM message_events WHERE timestamp_ms >= 1730678400000
)
GROUP BY ALL
