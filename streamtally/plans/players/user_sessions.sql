SELECT user_name, session_start, session_end,
       (epoch_us(session_end) - epoch_us(session_start)) // 60000000 AS duration_minutes,
       event_count, total_score
FROM event_sessions
