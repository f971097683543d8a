-- uses: accepted_requests
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests, count(ride_id) AS accepted,
       requests - accepted AS rejected, count(ride_id) FILTER (sending > 1) AS resent,
       rejected / requests AS reject_rate
FROM (SELECT *, row_number() OVER (PARTITION BY body ORDER BY received_at, request_id) AS sending FROM ride_requests)
LEFT JOIN accepted_requests USING (request_id)
GROUP BY hour_start
