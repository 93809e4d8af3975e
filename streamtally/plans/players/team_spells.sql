SELECT user_name, spell_no, team_name, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY user_name ORDER BY spell_no) AS valid_to,
       count(*) AS event_count, sum(score)::BIGINT AS total_score
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY event_time, event_id)
                  AS spell_no
    FROM (
        SELECT *, team_name IS DISTINCT FROM lag(team_name) OVER (
                      PARTITION BY user_name ORDER BY event_time, event_id) AS opens
        FROM complete_events
    )
)
GROUP BY user_name, spell_no, team_name
