SELECT topic, partition_no, count(*) AS record_count,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) FILTER (after_gap) AS gap_count, count(*) FILTER (resent) AS resent_records,
       count(*) FILTER (behind) AS out_of_order
FROM (
    SELECT *, offset_no > lag(offset_no) OVER by_offset + 1 AS after_gap,
           record_time < max(record_time) OVER by_offset AS behind,
           row_number() OVER (
               PARTITION BY topic, partition_no, record_time, record_key, record_value
           ) > 1 AS resent
    FROM kafka_records
    WINDOW by_offset AS (PARTITION BY topic, partition_no ORDER BY offset_no)
)
GROUP BY topic, partition_no
