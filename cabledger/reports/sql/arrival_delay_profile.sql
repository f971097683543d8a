-- uses: clean_messages
SELECT CASE WHEN delay <= 0 THEN 0 ELSE CAST(2 ** ceil(log2(delay)) AS BIGINT) END AS within_seconds,
       count(*) AS rides, coalesce(sum(fare_amount) FILTER (isfinite(fare_amount)), 0) AS revenue,
       sum(rides) OVER (ORDER BY within_seconds) / sum(rides) OVER () AS share_arrived
FROM (SELECT *, floor(epoch(broker_time)) - epoch(event_time) AS delay FROM clean_messages)
WHERE status = 'completed' AND event_time IS NOT NULL
GROUP BY within_seconds
