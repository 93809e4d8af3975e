SELECT message_id, make_timestamp(epoch_us(publish_time)) AS event_time, text
FROM text_messages LEFT JOIN decoded_bytes ON payload = content
