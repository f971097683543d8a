-- uses: clean_messages
SELECT driver_id, count(*) AS rides, count(DISTINCT ride_id) AS ride_ids,
       coalesce(sum(fare_amount) FILTER (isfinite(fare_amount)), 0) AS fare_sum
FROM clean_messages
GROUP BY driver_id
