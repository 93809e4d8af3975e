SELECT partition_no, offset_no, record_key, record_value,
       if(next_offset IS NULL, 'reset', 'commit') AS started_from
FROM text_records
LEFT JOIN (
    SELECT partition_no, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits
    WHERE group_name = 'tap' AND topic = 'chat'
    GROUP BY partition_no
) USING (partition_no)
WHERE topic = 'chat' AND (next_offset IS NULL OR offset_no >= next_offset)
