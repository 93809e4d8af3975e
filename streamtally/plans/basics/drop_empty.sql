SELECT message_id, word FROM message_words
