SELECT input_key,
       unnest(regexp_extract_all(argument || chr(10), '([^\r\n]*)(?:\r\n|\r|\n)', 1)) AS result_line
FROM call_arguments
WHERE starts
