-- uses: request_fields
WITH bodies AS (SELECT * FROM ride_requests LEFT JOIN json_values ON body = text AND NOT has_nan AND NOT has_infinity)
SELECT request_id, 'body' AS field, CASE WHEN type IS NULL THEN 'not_json' ELSE 'not_object' END AS reason
FROM bodies
WHERE type IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT request_id, field, CASE WHEN key IS NULL THEN 'missing' ELSE 'invalid' END
FROM (
    SELECT request_id, body,
           unnest(['ride_id', 'driver_id', 'client_id', 'status', 'fare_amount', 'event_timestamp']) AS field
    FROM bodies
    WHERE type = 'OBJECT'
) LEFT JOIN request_fields ON body = text AND field = key
WHERE normal IS NULL
