-- uses: timely_messages
SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, status, count(*) AS events,
       coalesce(sum(fare_amount) FILTER (isfinite(fare_amount)), 0) AS fare_sum
FROM timely_messages
GROUP BY window_start, status
