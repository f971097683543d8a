-- uses: rides
WITH limits AS (
    SELECT driver_id, list_sort(list(CAST(fare_amount AS DOUBLE))) AS fares,
           fares[(count(*) + 3) // 4] AS q1, fares[(3 * count(*) + 3) // 4] AS q3, q3 + 3 * (q3 - q1) AS fare_limit
    FROM rides
    WHERE paid
    GROUP BY driver_id
    HAVING count(*) >= 20
)
SELECT ride_id, driver_id, event_timestamp, fare_amount, fare_limit
FROM rides JOIN limits USING (driver_id)
WHERE paid AND fare_amount > fare_limit
