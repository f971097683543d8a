WITH weeks AS (
    SELECT driver_id, CAST(date_trunc('week', calc_date) AS DATE) AS week_start,
           CAST(count(*) AS INTEGER) AS days_worked,
           CAST(sum(coalesce(total_rides, 0)) AS BIGINT) AS rides,
           CAST(sum(coalesce(total_revenue, 0)) AS DECIMAL(28, 2)) AS revenue,
           first(calc_date ORDER BY coalesce(total_revenue, 0) DESC, calc_date) AS best_day
    FROM driver_revenue
    GROUP BY driver_id, week_start
)
SELECT this.*, CAST(this.revenue - earlier.revenue AS DECIMAL(28, 2)) AS revenue_change
FROM weeks AS this
LEFT JOIN weeks AS earlier ON earlier.driver_id = this.driver_id AND earlier.week_start = this.week_start - 7
