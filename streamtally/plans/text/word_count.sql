SELECT word, count(*) AS word_count, word || ': ' || count(*) AS output_line
FROM line_words
GROUP BY word
