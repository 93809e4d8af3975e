SELECT * FROM (
    SELECT record_key, record_value, record_time
    FROM text_records
    WHERE topic = 'scores' AND record_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_key ORDER BY record_time DESC, partition_no DESC, offset_no DESC
    ) = 1
)
WHERE record_value IS NOT NULL
