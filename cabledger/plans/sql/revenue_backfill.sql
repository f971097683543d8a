-- uses: booked_totals
WITH fresh AS (SELECT * FROM booked_totals WHERE calc_date BETWEEN DATE '2023-12-28' AND DATE '2024-01-26')
SELECT * FROM fresh
UNION ALL
SELECT * FROM driver_revenue ANTI JOIN fresh USING (driver_id, calc_date)
