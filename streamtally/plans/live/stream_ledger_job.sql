WITH branches(branch) AS (
    VALUES ('game_stats_team'), ('leaderboard_team'), ('game_stats_sessions'),
           ('leaderboard_user'), ('leaderboard_team_leader')
), hours AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(publish_time))) AS publish_hour,
           count(*) AS deliveries
    FROM game_messages
    GROUP BY ALL
), judged AS (
    SELECT branch, date_trunc('hour', publish_time) AS publish_hour, score,
           coalesce(publish_time >= CASE branch
               WHEN 'game_stats_team' THEN window_start + INTERVAL 60 MINUTE
               WHEN 'leaderboard_team' THEN window_start + INTERVAL 180 MINUTE
               WHEN 'game_stats_sessions' THEN event_time + INTERVAL 5 MINUTE END, false) AS is_late
    FROM message_events, branches
)
SELECT branch, publish_hour, deliveries, deliveries - count(score) AS malformed,
       count(*) FILTER (is_late) AS too_late, count(*) FILTER (NOT is_late) AS accepted,
       coalesce(sum(score) FILTER (NOT is_late), 0)::BIGINT AS accepted_score
FROM (SELECT * FROM branches, hours) LEFT JOIN judged USING (branch, publish_hour)
GROUP BY branch, publish_hour, deliveries
