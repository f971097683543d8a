-- uses: request_fields
-- The texts that pass validation, with their six fields in normal form.
SELECT text,
       max(normal) FILTER (key = 'ride_id') AS ride_id,
       CAST(max(normal) FILTER (key = 'driver_id') AS BIGINT) AS driver_id,
       CAST(max(normal) FILTER (key = 'client_id') AS BIGINT) AS client_id,
       max(normal) FILTER (key = 'status') AS status,
       CAST(max(normal) FILTER (key = 'fare_amount') AS DOUBLE) AS fare_amount,
       max(normal) FILTER (key = 'event_timestamp') AS event_timestamp
FROM json_values JOIN request_fields USING (text)
WHERE NOT has_nan AND NOT has_infinity
GROUP BY text
HAVING count(normal) = 6
