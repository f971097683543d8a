-- uses: rides
SELECT driver_id,
       CAST(count(*) AS INTEGER) AS total_rides,
       coalesce(TRY_CAST(sum(fare_amount) AS FLOAT), sign(sum(fare_amount)) * FLOAT 'inf') AS total_revenue,
       event_date AS calc_date
FROM rides
WHERE status = 'completed' AND event_date IS NOT NULL
GROUP BY driver_id, event_date
