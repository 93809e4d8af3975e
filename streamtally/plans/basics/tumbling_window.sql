SELECT event_id, window_start, window_start + INTERVAL 1 HOUR AS window_end FROM complete_events
