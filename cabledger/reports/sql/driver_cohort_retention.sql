WITH cohorts AS (
    SELECT driver_id, CAST(date_trunc('week', min(calc_date)) AS DATE) AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM driver_revenue
    GROUP BY driver_id
)
SELECT cohort_week, CAST((calc_date - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size,
       count(DISTINCT driver_id) AS active_drivers, active_drivers / cohort_size AS retention
FROM driver_revenue JOIN cohorts USING (driver_id)
GROUP BY cohort_week, weeks_later, cohort_size
