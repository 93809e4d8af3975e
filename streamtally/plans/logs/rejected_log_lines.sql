SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
       CASE WHEN field_count < 4 THEN 'too_few_fields'
            WHEN score IS NULL THEN 'bad_score'
            WHEN timestamp_ms IS NULL THEN 'bad_time' END AS reason,
       line_text
FROM log_fields JOIN game_log_lines USING (line_id, file_name)
QUALIFY reason IS NOT NULL
