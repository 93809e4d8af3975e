SELECT file_name, word,
       row_number() OVER (PARTITION BY file_name ORDER BY round(weight, 6) DESC, word)::INTEGER
           AS word_rank,
       word_count, file_count, weight
FROM (
    SELECT *, word_count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / file_count)
                  AS weight
    FROM (
        SELECT file_name, word, count(*) AS word_count,
               count(*) OVER (PARTITION BY word) AS file_count
        FROM line_words
        GROUP BY file_name, word
    )
)
QUALIFY word_rank <= 10
