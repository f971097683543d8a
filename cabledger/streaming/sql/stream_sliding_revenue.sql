-- uses: timely_messages
SELECT driver_id, window_start, count(*) AS rides, sum(fare_amount) AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM timely_messages
    WHERE status = 'completed' AND isfinite(fare_amount)
)
GROUP BY driver_id, window_start
