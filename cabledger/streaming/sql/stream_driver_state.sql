-- uses: timely_messages
SELECT driver_id, ride_id, status, event_time AS status_time, count(*) OVER (PARTITION BY driver_id) AS events
FROM timely_messages
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_time DESC, partition_id DESC, msg_offset DESC) = 1
