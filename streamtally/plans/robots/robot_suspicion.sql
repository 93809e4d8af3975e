WITH RECURSIVE edges AS (
    SELECT user_name, team_name,
           count(*) / sum(count(*)) OVER (PARTITION BY user_name) AS of_user,
           count(*) / sum(count(*)) OVER (PARTITION BY team_name) AS of_team
    FROM complete_events
    GROUP BY user_name, team_name
), users AS (
    SELECT user_name, is_robot IS TRUE AS known_robot,
           if(is_robot, 1 / count(*) FILTER (is_robot) OVER (), 0) AS start
    FROM (SELECT DISTINCT user_name FROM edges) LEFT JOIN user_labels USING (user_name)
), steps AS (
    SELECT 0 AS step, user_name, start AS suspicion FROM users
    UNION ALL
    SELECT step + 1, user_name, 0.85 * sum(pool * of_team) + 0.15 * start
    FROM (
        SELECT *, sum(suspicion * of_user) OVER (PARTITION BY team_name) AS pool
        FROM steps JOIN edges USING (user_name) JOIN users USING (user_name)
        WHERE step < 10
    )
    GROUP BY step, user_name, start
)
SELECT user_name, suspicion, known_robot FROM steps JOIN users USING (user_name) WHERE step = 10
