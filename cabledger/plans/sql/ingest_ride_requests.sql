-- uses: accepted_requests
SELECT * EXCLUDE (request_id) FROM accepted_requests
