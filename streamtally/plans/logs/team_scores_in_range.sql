SELECT team, count(*) AS event_count, sum(score)::BIGINT AS total_score
FROM contest_events
GROUP BY team
