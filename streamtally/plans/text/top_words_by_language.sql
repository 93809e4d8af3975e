SELECT lang, word,
       row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INTEGER AS word_rank,
       count(*) AS word_count,
       count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM (SELECT lang, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM documents)
GROUP BY lang, word
QUALIFY word_rank <= 100
