SELECT window_start, count(*) AS event_count, count(DISTINCT user_name) AS active_users,
       count(DISTINCT team_name) AS active_teams,
       sum(score) / count(DISTINCT user_name) AS mean_user_total
FROM complete_events
GROUP BY window_start
