SELECT team_name, window_start, total_score, timing, processing_time,
       count(*) OVER (PARTITION BY team_name, window_start) AS version_count
FROM (SELECT DISTINCT * FROM team_score_log WHERE timing IN ('EARLY', 'ON_TIME', 'LATE'))
QUALIFY row_number() OVER (
    PARTITION BY team_name, window_start
    ORDER BY processing_time DESC, timing = 'LATE' DESC, timing = 'ON_TIME' DESC, total_score DESC
) = 1
