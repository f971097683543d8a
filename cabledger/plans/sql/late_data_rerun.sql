-- uses: rides, clean_messages
WITH arrived AS (SELECT driver_id, fare_amount, event_date FROM clean_messages WHERE status = 'completed'),
fresh AS (
    SELECT driver_id,
           CAST(count(*) AS INTEGER) AS total_rides,
           TRY_CAST(printf('%.30f', TRY_CAST(sum(fare_amount) AS FLOAT)) AS DECIMAL(18, 2)) AS total_revenue,
           event_date AS calc_date
    FROM (SELECT driver_id, fare_amount, event_date FROM rides WHERE status = 'completed' UNION ALL FROM arrived)
    WHERE event_date IN (SELECT event_date FROM arrived)
    GROUP BY driver_id, event_date
)
SELECT *, true AS recomputed FROM fresh
UNION ALL
SELECT *, false FROM driver_revenue ANTI JOIN fresh USING (driver_id, calc_date)
