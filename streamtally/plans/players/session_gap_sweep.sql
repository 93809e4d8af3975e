WITH gaps AS (
    SELECT unnest([1, 5, 15, 30, 60]) AS gap_minutes
), marked AS (
    SELECT gap_minutes, user_name, event_time,
           event_time - to_minutes(gap_minutes) >= lag(event_time) OVER (
               PARTITION BY gap_minutes, user_name ORDER BY event_time) AS opens
    FROM gaps, complete_events
), sessions AS (
    SELECT gap_minutes, count(*) AS events,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) // 60000000 + gap_minutes
               AS minutes
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (
                      PARTITION BY gap_minutes, user_name ORDER BY event_time) AS number
        FROM marked
    )
    GROUP BY gap_minutes, user_name, number
)
SELECT gap_minutes, count(minutes) AS session_count,
       count(*) FILTER (events = 1) AS single_event_sessions,
       avg(minutes) AS mean_minutes, max(minutes) AS max_minutes
FROM gaps LEFT JOIN sessions USING (gap_minutes)
GROUP BY gap_minutes
