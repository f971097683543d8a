-- uses: clean_messages
SELECT partition_id, msg_offset, ride_id, driver_id, client_id, status, fare_amount, event_timestamp
FROM clean_messages LEFT JOIN (
    SELECT partition_id, max(msg_offset) AS skipped_to
    FROM ride_messages
    WHERE broker_time < TIMESTAMP '2024-01-30'
    GROUP BY partition_id
) USING (partition_id)
WHERE skipped_to IS NULL OR msg_offset > skipped_to
