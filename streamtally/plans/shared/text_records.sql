-- The broker's records with keys and values as text.
SELECT topic, partition_no, offset_no, make_timestamp(epoch_us(record_time)) AS record_time,
       keys.text AS record_key, bodies.text AS record_value
FROM kafka_records AS records
LEFT JOIN decoded_bytes AS keys ON records.record_key = keys.content
LEFT JOIN decoded_bytes AS bodies ON records.record_value = bodies.content
