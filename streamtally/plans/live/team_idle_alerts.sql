SELECT team_name, max(received_at) + INTERVAL 20 MINUTE AS alert_at,
       min(received_at) AS active_since, count(*) AS event_count, sum(score)::BIGINT AS total_score
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY team_name ORDER BY received_at) AS number
    FROM (
        SELECT *, received_at - INTERVAL 20 MINUTE
                  >= lag(received_at) OVER (PARTITION BY team_name ORDER BY received_at) AS opens
        FROM complete_events
    )
)
GROUP BY team_name, number
