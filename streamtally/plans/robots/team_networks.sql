WITH RECURSIVE members AS (
    SELECT DISTINCT user_name, team_name FROM game_events WHERE user_name <> '' AND team_name <> ''
), links AS (
    SELECT DISTINCT a.team_name, b.team_name AS other
    FROM members AS a JOIN members AS b USING (user_name)
), reached AS (
    SELECT team_name, other FROM links
    UNION
    SELECT reached.team_name, links.other FROM reached JOIN links ON reached.other = links.team_name
), networks AS (
    SELECT team_name, min(other) AS network FROM reached GROUP BY team_name
)
SELECT team_name, network, team_count, user_count
FROM networks
JOIN (
    SELECT network, count(DISTINCT team_name) AS team_count, count(DISTINCT user_name) AS user_count
    FROM networks JOIN members USING (team_name)
    GROUP BY network
) USING (network)
