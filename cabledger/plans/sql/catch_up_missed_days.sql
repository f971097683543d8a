-- uses: booked_totals
SELECT *
FROM booked_totals ANTI JOIN driver_revenue USING (calc_date)
WHERE calc_date BETWEEN DATE '2023-10-02' AND DATE '2024-01-28'
