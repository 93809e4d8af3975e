SELECT record_key, record_value,
       'received ' || coalesce(record_key, 'null') || ' ' || coalesce(record_value, 'null')
           AS log_line
FROM text_records
WHERE topic = 'scores'
