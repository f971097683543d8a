WITH marked AS (
    SELECT *, calc_date - lag(calc_date) OVER (PARTITION BY driver_id ORDER BY calc_date) > 1 AS opens
    FROM driver_revenue
    WHERE total_rides > 0
)
SELECT driver_id, min(calc_date) AS first_day, max(calc_date) AS last_day, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(total_rides) AS BIGINT) AS rides, CAST(sum(coalesce(total_revenue, 0)) AS DECIMAL(28, 2)) AS revenue
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY driver_id ORDER BY calc_date) AS streak FROM marked)
GROUP BY driver_id, streak
