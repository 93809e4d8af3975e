SELECT 'matched_words' AS counter, count(DISTINCT word) AS value
FROM line_words WHERE word IN ('Flourish', 'stomach')
UNION ALL
SELECT 'unmatched_words', count(DISTINCT word)
FROM line_words WHERE word NOT IN ('Flourish', 'stomach')
UNION ALL
SELECT 'parse_errors', count(*) FROM log_fields WHERE score IS NULL OR timestamp_ms IS NULL
UNION ALL
SELECT 'flagged_users', count(*) FROM hour_verdicts WHERE flagged
