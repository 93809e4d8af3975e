SELECT word, count(*) AS word_count, count(DISTINCT input_id) AS input_count
FROM (
    SELECT input_id, unnest(regexp_extract_all(
        translate(argument, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '\p{L}+')) AS word
    FROM call_arguments
    WHERE starts
)
GROUP BY word
