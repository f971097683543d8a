-- uses: booked_totals
SELECT driver_id, calc_date,
       CASE WHEN booked.driver_id IS NULL THEN 'missing' WHEN due.driver_id IS NULL THEN 'unsupported'
            WHEN booked.total_rides IS DISTINCT FROM due.total_rides
              OR booked.total_revenue IS DISTINCT FROM due.total_revenue THEN 'different' END AS finding,
       booked.total_rides, booked.total_revenue,
       due.total_rides AS expected_rides, due.total_revenue AS expected_revenue
FROM driver_revenue AS booked FULL JOIN booked_totals AS due USING (driver_id, calc_date)
WHERE finding IS NOT NULL AND calc_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-28'
