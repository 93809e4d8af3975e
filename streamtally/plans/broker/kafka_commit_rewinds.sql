SELECT commit_id, group_name, topic, partition_no, next_offset,
       make_timestamp(epoch_us(committed_at)) AS committed_at,
       lag(next_offset) OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_id)
           - next_offset AS offsets_back
FROM offset_commits
QUALIFY offsets_back > 0
