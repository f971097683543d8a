WITH accepted AS (
    SELECT batch_id
    FROM revenue_updates
    GROUP BY batch_id
    HAVING count(*) = count(DISTINCT (driver_id, calc_date)) FILTER (driver_id IS NOT NULL AND calc_date IS NOT NULL)
)
SELECT driver_id, total_rides, total_revenue, calc_date, batch_id
FROM (FROM driver_revenue UNION ALL BY NAME FROM revenue_updates SEMI JOIN accepted USING (batch_id))
QUALIFY row_number() OVER (PARTITION BY driver_id, calc_date ORDER BY batch_id DESC NULLS LAST) = 1
