-- uses: clean_lines
SELECT object_name, line_no, ride_id, driver_id, client_id, status, fare_amount, event_timestamp, event_date
FROM clean_lines
