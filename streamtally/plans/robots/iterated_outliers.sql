WITH RECURSIVE tests AS (
    SELECT window_start, user_name, total_score, 1 AS round_no, mean_user_total, flagged
    FROM hour_verdicts
    UNION ALL
    SELECT window_start, user_name, total_score, round_no + 1, avg(total_score) OVER same_hour,
           2 * total_score::HUGEINT * count(*) OVER same_hour > 5 * sum(total_score) OVER same_hour
    FROM (SELECT *, bool_or(flagged) OVER (PARTITION BY window_start) AS goes_on FROM tests)
    WHERE goes_on AND NOT flagged
    WINDOW same_hour AS (PARTITION BY window_start)
)
SELECT window_start, user_name, total_score, round_no, mean_user_total FROM tests WHERE flagged
