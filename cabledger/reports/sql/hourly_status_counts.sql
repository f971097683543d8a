-- uses: rides
SELECT date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (status = 'requested') AS requested, count(*) FILTER (status = 'en_route') AS en_route,
       count(*) FILTER (status = 'completed') AS completed, count(*) FILTER (status = 'cancelled') AS cancelled,
       count(*) - requested - en_route - completed - cancelled AS other,
       cancelled / nullif(completed + cancelled, 0) AS cancel_rate
FROM rides
WHERE event_time IS NOT NULL
GROUP BY hour_start
