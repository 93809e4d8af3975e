SELECT word, count(*) AS word_count, min(record_time) AS first_seen, max(record_time) AS last_seen
FROM (
    SELECT record_time, unnest(regexp_extract_all(record_value, '\p{L}+')) AS word
    FROM text_records
    WHERE topic = 'chat'
)
GROUP BY word
