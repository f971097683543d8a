-- uses: rides
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY driver_id ORDER BY event_time) + INTERVAL 4 HOURS AS opens
    FROM rides
    WHERE event_time IS NOT NULL
)
SELECT driver_id, min(event_time) AS shift_start, max(event_time) AS shift_end, count(*) AS events,
       count(*) FILTER (status = 'completed') AS completed_rides,
       coalesce(sum(fare_amount) FILTER (status = 'completed' AND isfinite(fare_amount)), 0) AS revenue
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY driver_id ORDER BY event_time) AS shift FROM marked)
GROUP BY driver_id, shift
