SELECT line_text AS output_line FROM text_lines
