WITH cohorts AS (
    SELECT user_name, min(event_time)::DATE AS cohort_day,
           count(*) OVER (PARTITION BY min(event_time)::DATE) AS cohort_users
    FROM complete_events
    GROUP BY user_name
)
SELECT cohort_day, (event_time::DATE - cohort_day)::INTEGER AS day_offset,
       count(DISTINCT user_name) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM complete_events JOIN cohorts USING (user_name)
GROUP BY cohort_day, day_offset, cohort_users
