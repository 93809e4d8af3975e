SELECT file_name, count(*) AS line_count,
       count(*) FILTER (regexp_full_match(line_text, '[\x00-\x20]*')) AS blank_lines,
       sum(units)::BIGINT AS total_length, min(units) AS min_length, max(units) AS max_length,
       avg(units) AS mean_length
FROM (
    SELECT *, length(regexp_replace(line_text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS units
    FROM text_lines
)
GROUP BY ROLLUP (file_name)
