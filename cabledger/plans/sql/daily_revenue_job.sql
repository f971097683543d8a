-- uses: booked_totals
WITH fresh AS (SELECT * FROM booked_totals WHERE calc_date = DATE '2024-01-15')
SELECT * FROM fresh
UNION ALL
SELECT * FROM driver_revenue ANTI JOIN fresh USING (driver_id, calc_date)
