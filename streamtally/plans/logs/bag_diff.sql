WITH logged AS (
    SELECT "user", team, score, timestamp_ms, count(*) AS copies FROM log_events GROUP BY ALL
), published AS (
    SELECT "user", team, score, timestamp_ms, count(*) AS copies FROM payload_events GROUP BY ALL
)
SELECT "user", team, score, timestamp_ms,
       coalesce(logged.copies, 0) AS log_count, coalesce(published.copies, 0) AS message_count
FROM logged FULL JOIN published USING ("user", team, score, timestamp_ms)
WHERE log_count <> message_count
