-- uses: rides, clean_messages
SELECT *, 'stored' AS origin FROM driver_revenue WHERE calc_date <= DATE '2024-01-21'
UNION ALL
SELECT driver_id, CAST(count(*) AS INTEGER),
       TRY_CAST(printf('%.30f', TRY_CAST(sum(fare_amount) AS FLOAT)) AS DECIMAL(18, 2)), event_date, 'live'
FROM (FROM rides UNION ALL BY NAME FROM clean_messages)
WHERE status = 'completed' AND event_date > DATE '2024-01-21'
GROUP BY driver_id, event_date
