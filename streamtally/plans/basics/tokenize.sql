SELECT line_id, word FROM line_words
