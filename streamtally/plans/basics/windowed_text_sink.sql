SELECT date_trunc('hour', make_timestamp(epoch_us(publish_time))) AS window_start,
       replace(replace(replace(text, '\', '\\'), chr(13), '\r'), chr(10), '\n') AS output_line
FROM text_messages JOIN decoded_bytes ON payload = content
