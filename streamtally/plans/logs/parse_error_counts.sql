SELECT file_name, count(*) AS line_count,
       count(*) FILTER (field_count < 4) AS too_few_fields,
       count(*) FILTER (field_count >= 4 AND score IS NULL) AS bad_score,
       count(*) FILTER (field_count >= 4 AND score IS NOT NULL AND timestamp_ms IS NULL)
           AS bad_time,
       count(*) FILTER (score IS NOT NULL AND timestamp_ms IS NOT NULL) AS valid_lines
FROM log_fields
GROUP BY file_name
