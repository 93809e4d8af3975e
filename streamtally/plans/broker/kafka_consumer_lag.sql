SELECT group_name, topic, partition_no, next_offset, max(offset_no) AS last_offset,
       count(*) FILTER (next_offset IS NULL OR offset_no >= next_offset) AS unread_records,
       make_timestamp(
           min(epoch_us(record_time)) FILTER (next_offset IS NULL OR offset_no >= next_offset)
       ) AS oldest_unread_time
FROM (SELECT DISTINCT group_name, topic FROM offset_commits)
JOIN kafka_records USING (topic)
LEFT JOIN (
    SELECT group_name, topic, partition_no, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits
    GROUP BY ALL
) USING (group_name, topic, partition_no)
GROUP BY group_name, topic, partition_no, next_offset
