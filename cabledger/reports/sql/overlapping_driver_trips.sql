-- uses: rides
WITH trips AS (
    SELECT driver_id, min(event_time) FILTER (status = 'en_route') AS began,
           min(event_time) FILTER (status = 'completed') AS ended
    FROM rides
    WHERE ride_id <> ''
    GROUP BY driver_id, ride_id
    HAVING date_diff('second', began, ended) BETWEEN 1 AND 21600
),
sweep AS (
    SELECT *, sum(step) OVER (PARTITION BY driver_id ORDER BY moment, step ROWS UNBOUNDED PRECEDING) AS under_way
    FROM (SELECT driver_id, unnest([began, ended]) AS moment, unnest([1, -1]) AS step FROM trips)
)
SELECT driver_id, count(*) AS trips, CAST(sum(under_way - 1) AS BIGINT) AS overlapping_pairs,
       CAST(max(under_way) AS BIGINT) AS peak_trips
FROM sweep
WHERE step = 1
GROUP BY driver_id
