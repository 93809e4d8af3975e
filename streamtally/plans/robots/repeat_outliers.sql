WITH runs AS (
    SELECT user_name, count(*) AS hours
    FROM (
        SELECT user_name, window_start - to_hours(
                   row_number() OVER (PARTITION BY user_name ORDER BY window_start)) AS run
        FROM hour_verdicts
        WHERE flagged
    )
    GROUP BY user_name, run
)
SELECT user_name, count(DISTINCT window_start) FILTER (flagged) AS flagged_hours,
       count(DISTINCT window_start) AS active_hours, longest_run,
       count(DISTINCT team_name) FILTER (flagged) AS teams_helped
FROM complete_events
JOIN hour_verdicts USING (window_start, user_name)
JOIN (SELECT user_name, max(hours) AS longest_run FROM runs GROUP BY ALL) USING (user_name)
GROUP BY user_name, longest_run
HAVING flagged_hours >= 2
