-- The records of the scores topic whose value has all four fields, with the right types.
SELECT * FROM (
    SELECT partition_no, offset_no, record_time,
           if(json_type(body, '$.user') = 'VARCHAR', body ->> '$.user', NULL) AS "user",
           if(json_type(body, '$.team') = 'VARCHAR', body ->> '$.team', NULL) AS team,
           TRY_CAST(regexp_extract(body -> '$.score', '^-?[0-9]+$') AS INTEGER) AS score,
           TRY_CAST(regexp_extract(body -> '$.timestamp_ms', '^-?[0-9]+$') AS BIGINT)
               AS timestamp_ms
    FROM (SELECT *, TRY_CAST(record_value AS JSON) AS body FROM text_records)
    WHERE topic = 'scores'
)
WHERE COLUMNS(*) IS NOT NULL
