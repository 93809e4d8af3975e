SELECT lateness_minutes, count(*) FILTER (NOT dropped) AS kept_events,
       count(*) FILTER (dropped) AS dropped_events,
       coalesce(sum(score) FILTER (dropped), 0)::BIGINT AS dropped_score,
       count(DISTINCT (team_name, window_start)) FILTER (dropped) AS affected_results
FROM (
    SELECT *, received_at >= window_start + to_minutes(60 + lateness_minutes) AS dropped
    FROM (SELECT unnest([0, 5, 10, 30, 60, 120, 360, 1440]) AS lateness_minutes)
    LEFT JOIN complete_events ON true
)
GROUP BY lateness_minutes
