WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, publish_time) AS window_start, word,
           count(*) AS word_count
    FROM message_words
    GROUP BY ALL
)
SELECT this.*, coalesce(earlier.word_count, 0) AS previous_count
FROM counts AS this
LEFT JOIN counts AS earlier
    ON earlier.word = this.word AND earlier.window_start = this.window_start - INTERVAL 5 MINUTE
WHERE this.word_count >= 5 AND this.word_count >= 3 * previous_count
