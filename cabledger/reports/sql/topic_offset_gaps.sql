SELECT partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing, lag(broker_time) OVER in_order AS time_before,
       broker_time AS time_after
FROM ride_messages
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing > 0
