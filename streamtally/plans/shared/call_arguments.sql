-- The argument of each program call. Linux takes under 131,072 bytes per argument, and no NUL.
SELECT *, strlen(argument) < 131072 AND NOT contains(argument, chr(0)) AS starts
FROM (SELECT input_id, input_key, coalesce(input_value, 'null') AS argument FROM program_inputs)
