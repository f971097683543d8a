SELECT grain, coalesce(start, min(calc_date)) AS period_start, count(DISTINCT driver_id) AS drivers,
       CAST(sum(coalesce(total_rides, 0)) AS BIGINT) AS rides,
       CAST(sum(coalesce(total_revenue, 0)) AS DECIMAL(28, 2)) AS revenue,
       CAST(revenue AS DOUBLE) / nullif(rides, 0) AS revenue_per_ride
FROM (
    SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
           CAST(unnest([calc_date, date_trunc('week', calc_date), date_trunc('month', calc_date), NULL]) AS DATE)
               AS start
    FROM driver_revenue
)
GROUP BY grain, start
