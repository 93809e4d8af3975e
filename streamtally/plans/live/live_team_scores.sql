WITH RECURSIVE arrivals AS (
    SELECT team_name, window_start, received_at, score,
           window_start + INTERVAL 1 HOUR AS window_end,
           if(received_at < window_end,
              least(received_at + INTERVAL 5 MINUTE, window_end),
              least(received_at + INTERVAL 10 MINUTE, window_end + INTERVAL 120 MINUTE)) AS due
    FROM complete_events
    WHERE received_at < window_start + INTERVAL 180 MINUTE
), timers AS (
    SELECT team_name, window_start, min(due) AS fired_at FROM arrivals GROUP BY ALL
    UNION ALL
    SELECT team_name, window_start, min(due)
    FROM timers JOIN arrivals USING (team_name, window_start)
    WHERE received_at >= fired_at
    GROUP BY ALL
), firings AS (
    SELECT DISTINCT * FROM (
        SELECT * FROM timers
        UNION ALL
        SELECT team_name, window_start, window_end FROM arrivals WHERE received_at < window_end
    )
)
SELECT team_name, window_start,
       (row_number() OVER (PARTITION BY team_name, window_start ORDER BY fired_at) - 1)::INTEGER
           AS pane_index,
       CASE WHEN fired_at < window_end THEN 'EARLY'
            WHEN fired_at = window_end THEN 'ON_TIME'
            ELSE 'LATE' END AS timing,
       fired_at, sum(score)::BIGINT AS total_score
FROM firings JOIN arrivals USING (team_name, window_start)
WHERE received_at < fired_at
GROUP BY team_name, window_start, window_end, fired_at
