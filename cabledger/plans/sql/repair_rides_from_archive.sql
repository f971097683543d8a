-- uses: clean_lines
SELECT ride_id, driver_id, client_id, status, fare_amount, event_timestamp FROM clean_lines
EXCEPT
SELECT * FROM stored_rides
