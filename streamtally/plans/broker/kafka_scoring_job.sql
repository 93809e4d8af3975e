SELECT window_start, team,
       coalesce(sum(score) FILTER (hours_on < 3), 0)::BIGINT AS total_score,
       count(*) FILTER (hours_on < 1) AS on_time_records,
       count(*) FILTER (hours_on >= 1 AND hours_on < 3) AS late_records,
       count(*) FILTER (hours_on >= 3) AS expired_records
FROM (
    SELECT *, coalesce(epoch_us(clock) - epoch_us(window_start), 0) / 3600000000 AS hours_on
    FROM (
        SELECT team, score, date_trunc('hour', record_time) AS window_start,
               max(record_time) FILTER (epoch_us(record_time) <= epoch_us(now())) OVER (
                   PARTITION BY partition_no ORDER BY offset_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM valid_scores
    )
)
GROUP BY ALL
