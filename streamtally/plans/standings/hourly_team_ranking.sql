WITH ranks AS (
    SELECT window_start, team_name, sum(score)::BIGINT AS total_score,
           rank() OVER (PARTITION BY window_start ORDER BY sum(score) DESC) AS team_rank
    FROM complete_events
    GROUP BY window_start, team_name
)
SELECT this.*, earlier.team_rank AS previous_rank
FROM ranks AS this
LEFT JOIN ranks AS earlier
    ON earlier.team_name = this.team_name
   AND earlier.window_start = this.window_start - INTERVAL 1 HOUR
WHERE this.team_rank <= 10
