SELECT partition_id, batch_no, CAST(count(*) AS INTEGER) AS records, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       strftime(arg_max(broker_time, msg_offset), 'raw_rides_%Y%m%d_%H%M%S.jsonl') AS label,
       count(*) OVER (PARTITION BY label) > 1 AS label_shared
FROM (
    SELECT *, (row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1) // 50 AS batch_no
    FROM ride_messages
)
GROUP BY partition_id, batch_no
