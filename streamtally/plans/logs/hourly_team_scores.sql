SELECT *,
       'window_start: '
       || strftime(timezone('America/Los_Angeles', timezone('UTC', window_start)),
                   '%Y-%m-%d %H:%M:%S.%g')
       || ', total_score: ' || total_score || ', team: ' || team AS output_line
FROM (SELECT window_start, team, sum(score)::BIGINT AS total_score FROM period_events GROUP BY ALL)
