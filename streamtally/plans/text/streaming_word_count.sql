SELECT time_bucket(INTERVAL 5 MINUTE, publish_time) AS window_start, word,
       count(*) AS word_count, word || ': ' || count(*) AS output_line
FROM message_words
GROUP BY window_start, word
