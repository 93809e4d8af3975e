-- The game messages with a well-formed payload; the event time is null without a good attribute.
SELECT * FROM (
    SELECT message_id, make_timestamp(epoch_us(publish_time)) AS publish_time,
           fields[1] AS "user", fields[2] AS team,
           TRY_CAST(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INTEGER) AS score,
           TRY_CAST(regexp_extract(fields[4], '^[+-]?[0-9]+$') AS BIGINT) AS timestamp_ms,
           epoch_ms(TRY_CAST(regexp_extract(attributes['timestamp_ms'], '^[0-9]{1,14}$') AS BIGINT))
               AS event_time
    FROM (
        SELECT *, list_transform(
            string_split(text, ','),
            lambda field: regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fields
        FROM game_messages JOIN decoded_bytes ON payload = content
    )
)
WHERE score IS NOT NULL AND timestamp_ms IS NOT NULL
