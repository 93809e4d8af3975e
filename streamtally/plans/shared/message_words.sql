-- Every occurrence of a word in the text messages.
SELECT message_id, make_timestamp(epoch_us(publish_time)) AS publish_time,
       unnest(regexp_extract_all(text, '\p{L}+')) AS word
FROM text_messages JOIN decoded_bytes ON payload = content
