-- uses: valid_events
SELECT request_id, valid_events.* EXCLUDE (text) FROM ride_requests JOIN valid_events ON body = text
