SELECT input_id, input_key,
       if(starts, '\x00\xFF'::BLOB || encode(argument) || '\x0D\x0A'::BLOB, NULL) AS result_bytes
FROM call_arguments
