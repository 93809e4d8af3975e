SELECT word, count(*) AS word_count
FROM line_words
WHERE regexp_full_match(word, '\p{Lu}\p{Ll}+')
GROUP BY word
