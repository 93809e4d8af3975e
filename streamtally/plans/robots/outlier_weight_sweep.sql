SELECT weight_percent, count(*) FILTER (suspected) AS suspected_users,
       count(*) FILTER (suspected AND is_robot) AS robots_caught,
       count(*) FILTER (NOT suspected AND is_robot) AS robots_missed,
       count(*) FILTER (suspected AND NOT is_robot) AS humans_suspected
FROM (
    SELECT weight_percent, user_name,
           bool_or(100 * total_score::HUGEINT * all_users > weight_percent * all_scores)
               AS suspected
    FROM (SELECT unnest([150, 200, 250, 300, 400, 600]) AS weight_percent)
    LEFT JOIN hour_verdicts ON true
    GROUP BY ALL
)
LEFT JOIN user_labels USING (user_name)
GROUP BY weight_percent
