SELECT user_name, session_start, session_end, event_count, first_load_day, last_load_day
FROM event_sessions
