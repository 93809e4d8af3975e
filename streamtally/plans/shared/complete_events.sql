-- The game events that hold no null, with times as plain UTC timestamps.
SELECT *, date_trunc('hour', event_time) AS window_start
FROM (
    SELECT event_id, user_name, team_name, score,
           make_timestamp(epoch_us(event_time)) AS event_time,
           make_timestamp(epoch_us(received_at)) AS received_at
    FROM game_events
    WHERE COLUMNS(*) IS NOT NULL
)
