SELECT DISTINCT user_name, window_start FROM complete_events
