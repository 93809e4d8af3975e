SELECT window_start, user_name, event_count, all_events / all_users AS mean_event_count,
       flagged AS flagged_by_score
FROM hour_verdicts
WHERE 2 * event_count * all_users > 5 * all_events
