-- uses: json_members
-- The six ride fields of every object, as the stream reads them.
SELECT text,
       max(value) FILTER (key = 'ride_id') AS ride_id,
       max(id) FILTER (key = 'driver_id') AS driver_id,
       max(id) FILTER (key = 'client_id') AS client_id,
       max(value) FILTER (key = 'status') AS status,
       max(coalesce(TRY_CAST(number AS FLOAT), sign(number) * FLOAT 'inf')) FILTER (key = 'fare_amount') AS fare_amount,
       max(value) FILTER (key = 'event_timestamp') AS event_timestamp
FROM (
    SELECT *,
           CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN CAST(TRY_CAST(value AS INTEGER) AS BIGINT) END AS id,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(value AS DOUBLE) END AS number
    FROM json_members
)
GROUP BY text
