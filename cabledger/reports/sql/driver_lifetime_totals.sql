-- uses: rides
SELECT driver_id, count(*) AS events, count(*) FILTER (status = 'completed') AS total_rides,
       coalesce(sum(fare_amount) FILTER (status = 'completed' AND isfinite(fare_amount)), 0) AS total_revenue,
       min(event_date) FILTER (status = 'completed') AS first_day,
       max(event_date) FILTER (status = 'completed') AS last_day
FROM rides
GROUP BY driver_id
