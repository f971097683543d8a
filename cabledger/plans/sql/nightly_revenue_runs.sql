-- uses: clean_messages
SELECT driver_id,
       CAST(count(*) AS INTEGER) AS total_rides,
       TRY_CAST(printf('%.30f', TRY_CAST(sum(fare_amount) AS FLOAT)) AS DECIMAL(18, 2)) AS total_revenue,
       event_date AS calc_date
FROM clean_messages
WHERE status = 'completed' AND event_date BETWEEN DATE '2024-01-29' AND DATE '2024-02-04'
  AND broker_time < event_date + INTERVAL 26 HOURS
GROUP BY driver_id, event_date
