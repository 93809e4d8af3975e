-- Each log line's fields; a score or time that is no integer of its width is null.
SELECT line_id, file_name, len(fields) AS field_count, fields[1] AS "user", fields[2] AS team,
       TRY_CAST(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INTEGER) AS score,
       TRY_CAST(regexp_extract(fields[4], '^[+-]?[0-9]+$') AS BIGINT) AS timestamp_ms
FROM (
    SELECT *, list_transform(
        string_split(line_text, ','),
        lambda field: regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fields
    FROM game_log_lines
)
