-- uses: clean_messages
SELECT partition_id, msg_offset, ride_id, driver_id, client_id, status, fare_amount, event_timestamp,
       CASE WHEN broker_time < TIMESTAMP '2024-02-01' THEN 1 ELSE 2 END AS run_no
FROM clean_messages
