-- uses: revenue_upsert_batches
SELECT calc_date,
       count(*) - count(booked.driver_id) AS inserted,
       count(booked.driver_id) FILTER (booked.total_rides IS DISTINCT FROM restated.total_rides
                                       OR booked.total_revenue IS DISTINCT FROM restated.total_revenue) AS changed,
       count(*) - inserted - changed AS unchanged,
       CAST(sum(coalesce(restated.total_revenue, 0) - coalesce(booked.total_revenue, 0)) AS DECIMAL(28, 2))
           AS revenue_change
FROM revenue_upsert_batches AS restated LEFT JOIN driver_revenue AS booked USING (driver_id, calc_date)
WHERE batch_id IS NOT NULL
GROUP BY calc_date
