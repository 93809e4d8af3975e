SELECT partition_no, offset_no,
       CASE WHEN record_value IS NULL THEN 'deleted'
            WHEN score IS NULL THEN 'rejected'
            ELSE 'ok' END AS status,
       "user", team, score, timestamp_ms
FROM text_records LEFT JOIN valid_scores USING (partition_no, offset_no)
WHERE topic = 'scores'
