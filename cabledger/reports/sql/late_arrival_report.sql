-- uses: clean_messages
SELECT event_date, count(*) AS rides, count(*) FILTER (late) AS late_rides,
       count(DISTINCT driver_id) FILTER (late) AS late_drivers,
       coalesce(sum(fare_amount) FILTER (late AND isfinite(fare_amount)), 0) AS late_revenue,
       max(broker_time) AS last_arrival
FROM (SELECT *, broker_time >= event_date + INTERVAL 26 HOURS AS late FROM clean_messages)
WHERE status = 'completed' AND event_date IS NOT NULL
GROUP BY event_date
