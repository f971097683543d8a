-- uses: parsed_messages
SELECT partition_id, msg_offset, ride_id, driver_id, client_id, status, fare_amount, event_timestamp
FROM parsed_messages
