-- Every occurrence of a word in the text collection, with its place in its line.
SELECT file_name, line_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
FROM (SELECT *, regexp_extract_all(line_text, '\p{L}+') AS words FROM text_lines)
