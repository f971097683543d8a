-- uses: clean_messages
SELECT ride_id, driver_id, client_id, status, fare_amount, event_timestamp FROM clean_messages
EXCEPT
SELECT * FROM stored_rides
