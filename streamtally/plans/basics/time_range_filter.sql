SELECT * FROM contest_events
