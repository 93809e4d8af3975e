SELECT record_key, record_value FROM text_records WHERE topic = 'scores'
