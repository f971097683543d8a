-- uses: daily_driver_revenue
SELECT * REPLACE (TRY_CAST(printf('%.30f', total_revenue) AS DECIMAL(18, 2)) AS total_revenue)
FROM daily_driver_revenue
