SELECT date_trunc('hour', publish_time) AS window_start, word, count(*) AS word_count
FROM message_words
GROUP BY ALL
