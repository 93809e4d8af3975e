SELECT load_day, window_start, team_name,
       sum(gain) OVER (by_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::BIGINT
           AS old_total,
       sum(gain) OVER by_day::BIGINT AS new_total
FROM (
    SELECT received_at::DATE AS load_day, window_start, team_name, sum(score) AS gain
    FROM complete_events
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY window_start, team_name ORDER BY load_day)
