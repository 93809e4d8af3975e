SELECT user_name, count(*) AS event_count,
       count(*) FILTER (event_time > received_at + INTERVAL 1 MINUTE) AS events_ahead,
       max((epoch_us(event_time) - epoch_us(received_at)) // 1000000)
           FILTER (event_time > received_at + INTERVAL 1 MINUTE) AS most_seconds_ahead,
       count(*) FILTER (event_time < received_at - INTERVAL 30 DAY) AS events_after_reset
FROM complete_events
GROUP BY user_name
HAVING events_ahead + events_after_reset > 0
