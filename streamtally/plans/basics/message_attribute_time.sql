SELECT message_id, make_timestamp(epoch_us(publish_time)) AS publish_time,
       epoch_ms(TRY_CAST(regexp_extract(attributes['timestamp_ms'], '^[0-9]{1,14}$') AS BIGINT))
           AS event_time
FROM game_messages
