SELECT calc_date,
       CAST(row_number() OVER (PARTITION BY calc_date ORDER BY total_revenue DESC, driver_id) AS INTEGER) AS place,
       driver_id, total_rides, total_revenue,
       CAST(total_revenue AS DOUBLE) / nullif(sum(total_revenue) OVER (PARTITION BY calc_date), 0) AS share
FROM driver_revenue
WHERE total_revenue IS NOT NULL
QUALIFY place <= 10
