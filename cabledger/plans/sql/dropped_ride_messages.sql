-- uses: parsed_messages
SELECT partition_id, msg_offset,
       CASE WHEN len(nulls) = 6 THEN 'unreadable' WHEN fare_amount IS NULL THEN 'no_fare'
            WHEN fare_amount <= 0 THEN 'fare_not_positive' ELSE 'incomplete' END AS reason,
       coalesce(array_to_string(nulls, ','), '') AS null_fields
FROM (
    SELECT *,
           list_where(['ride_id', 'driver_id', 'client_id', 'status', 'fare_amount', 'event_timestamp'],
                      [ride_id IS NULL, driver_id IS NULL, client_id IS NULL, status IS NULL, fare_amount IS NULL,
                       event_timestamp IS NULL]) AS nulls
    FROM parsed_messages
    WHERE NOT clean
)
