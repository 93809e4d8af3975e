SELECT ['day_team', 'day', 'team', 'all'][grouping(local_day, team_name) + 1] AS grain,
       local_day, team_name, count(*) AS event_count, sum(score)::BIGINT AS total_score,
       count(DISTINCT user_name) AS active_users
FROM (
    SELECT *, timezone('America/Los_Angeles', timezone('UTC', event_time))::DATE AS local_day
    FROM complete_events
)
GROUP BY CUBE (local_day, team_name)
