-- Each user's hourly total, the hour's figures, and the verdict of the robot rule.
SELECT *, all_scores / all_users AS mean_user_total,
       2 * total_score::HUGEINT * all_users > 5 * all_scores AS flagged
FROM (
    SELECT window_start, user_name, count(*) AS event_count, sum(score)::BIGINT AS total_score,
           count(*) OVER same_hour AS all_users,
           sum(count(*)) OVER same_hour AS all_events,
           sum(sum(score)) OVER same_hour AS all_scores
    FROM complete_events
    GROUP BY window_start, user_name
    WINDOW same_hour AS (PARTITION BY window_start)
)
