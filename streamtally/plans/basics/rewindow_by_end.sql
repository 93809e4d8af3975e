SELECT user_name, session_start, session_end,
       time_bucket(INTERVAL 30 MINUTE, session_end - INTERVAL 1 MICROSECOND) AS window_start
FROM event_sessions
