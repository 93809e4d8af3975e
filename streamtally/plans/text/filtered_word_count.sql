SELECT word, count(*) AS word_count,
       count(*) FILTER (word IN ('Flourish', 'stomach')) OVER () AS matched_words,
       count(*) FILTER (word NOT IN ('Flourish', 'stomach')) OVER () AS unmatched_words
FROM line_words
GROUP BY word
QUALIFY matched_words > 0 AND word IN ('Flourish', 'stomach')
