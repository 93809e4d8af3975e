SELECT input_id,
       CASE WHEN NOT starts THEN 'bad_argument'
            WHEN starts_with(argument, '~') THEN 'timeout'
            WHEN starts_with(argument, '!') THEN 'nonzero_exit'
            WHEN starts_with(argument, '?') THEN 'no_result'
            ELSE 'ok' END AS outcome,
       CASE outcome WHEN 'nonzero_exit' THEN 3 WHEN 'no_result' THEN 0 WHEN 'ok' THEN 0 END
           AS exit_code,
       CASE outcome WHEN 'nonzero_exit' THEN 'rejected' WHEN 'no_result' THEN 'skipped' END
           AS error_line
FROM call_arguments
