SELECT team_name, sum(if(is_robot, 0, score))::BIGINT AS total_score,
       count(*) FILTER (is_robot IS NOT TRUE) AS passed_events,
       count(*) FILTER (is_robot) AS blocked_events
FROM complete_events LEFT JOIN user_labels USING (user_name)
GROUP BY team_name
