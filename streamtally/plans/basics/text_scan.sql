SELECT line_text FROM game_log_lines
