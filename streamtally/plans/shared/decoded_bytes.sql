-- Every binary value of the tables as text, with U+FFFD for each ill-formed UTF-8 sequence.
SELECT content, coalesce(
    try(decode(content)),
    array_to_string(list_transform(
        regexp_extract_all(
            hex(content),
            '(?:C[2-9A-F]|D.)(?:[89AB].)?'
            || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}'
            || '|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')
) AS text
FROM (
    SELECT payload AS content FROM game_messages
    UNION SELECT payload FROM text_messages
    UNION SELECT record_key FROM kafka_records
    UNION SELECT record_value FROM kafka_records
)
