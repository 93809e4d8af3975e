SELECT event_id, window_start, user_name, team_name, score
FROM complete_events JOIN hour_verdicts USING (window_start, user_name)
WHERE NOT flagged
