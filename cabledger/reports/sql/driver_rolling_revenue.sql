SELECT driver_id, calc_date,
       CAST(sum(coalesce(total_rides, 0)) OVER last_week AS BIGINT) AS rides_7d,
       CAST(sum(coalesce(total_revenue, 0)) OVER last_week AS DECIMAL(28, 2)) AS revenue_7d,
       CAST(sum(coalesce(total_revenue, 0)) OVER this_month AS DECIMAL(28, 2)) AS month_to_date,
       CAST(sum(coalesce(total_revenue, 0)) OVER so_far AS DECIMAL(28, 2)) AS running_revenue
FROM driver_revenue
WINDOW last_week AS (PARTITION BY driver_id ORDER BY calc_date RANGE INTERVAL 6 DAYS PRECEDING),
       this_month AS (PARTITION BY driver_id, date_trunc('month', calc_date) ORDER BY calc_date),
       so_far AS (PARTITION BY driver_id ORDER BY calc_date)
