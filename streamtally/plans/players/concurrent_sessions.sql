WITH pieces AS (
    SELECT session_start, session_end, unnest(
        range(date_trunc('hour', session_start), session_end, INTERVAL 1 HOUR)) AS window_start
    FROM event_sessions
), moments AS (
    SELECT window_start, moment, count(*) AS open_sessions,
           count(*) FILTER (session_start <= moment AND moment < session_end) AS open_now
    FROM (SELECT DISTINCT window_start, greatest(session_start, window_start) AS moment FROM pieces)
    JOIN pieces USING (window_start)
    GROUP BY window_start, moment
)
SELECT window_start, open_sessions, max(open_now) AS peak_sessions FROM moments GROUP BY ALL
