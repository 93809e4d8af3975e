-- Each user's sessions, with a gap of five minutes.
SELECT user_name, min(event_time) AS session_start,
       max(event_time) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS event_count, sum(score)::BIGINT AS total_score,
       min(received_at)::DATE AS first_load_day, max(received_at)::DATE AS last_load_day
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY event_time) AS number
    FROM (
        SELECT *, event_time - INTERVAL 5 MINUTE
                  >= lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time) AS opens
        FROM complete_events
    )
)
GROUP BY user_name, number
