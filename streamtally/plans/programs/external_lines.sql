SELECT input_id, input_key, generate_subscripts(runs, 1)::INTEGER AS line_no,
       'w:' || unnest(runs) AS result_line
FROM (SELECT *, regexp_extract_all(argument, '[^ \t\r\n]+') AS runs FROM call_arguments)
WHERE starts
