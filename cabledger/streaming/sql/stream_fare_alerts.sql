-- uses: rides, clean_messages
WITH usual AS (
    SELECT client_id, list_sort(list(fare_amount))[(count(*) + 1) // 2] AS usual_fare
    FROM rides
    WHERE paid
    GROUP BY client_id
    HAVING count(*) >= 5
)
SELECT partition_id, msg_offset, ride_id, driver_id, client_id, fare_amount, usual_fare
FROM clean_messages JOIN usual USING (client_id)
WHERE status = 'completed' AND isfinite(fare_amount) AND fare_amount > 4 * CAST(usual_fare AS DOUBLE)
