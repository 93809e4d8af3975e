SELECT first_word, second_word, count(*) AS pair_count
FROM (
    SELECT lag(word) OVER (PARTITION BY file_name ORDER BY line_id, place) AS first_word,
           word AS second_word
    FROM line_words
)
WHERE first_word IS NOT NULL
GROUP BY ALL
