WITH teams AS (
    SELECT window_start, team_name, sum(score) AS raw, sum(score) FILTER (NOT flagged) AS clean
    FROM complete_events JOIN hour_verdicts USING (window_start, user_name)
    GROUP BY ALL
), winners AS (
    SELECT window_start, first(team_name ORDER BY raw DESC, team_name) AS raw_winner,
           first(team_name ORDER BY clean DESC, team_name) FILTER (clean IS NOT NULL)
               AS clean_winner
    FROM teams
    GROUP BY window_start
)
SELECT window_start, count(*) FILTER (flagged) AS flagged_users,
       sum(if(flagged, total_score, 0))::BIGINT AS removed_score, raw_winner, clean_winner
FROM hour_verdicts JOIN winners USING (window_start)
GROUP BY window_start, raw_winner, clean_winner
