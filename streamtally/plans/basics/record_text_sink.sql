SELECT 'team: ' || team || ', event_count: ' || count(*) || ', total_score: ' || sum(score)
           AS output_line
FROM log_events
GROUP BY team
