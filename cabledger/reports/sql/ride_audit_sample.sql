SELECT driver_id,
       CAST(row_number() OVER (PARTITION BY driver_id ORDER BY sha256('audit-1:' || ride_id)) AS INTEGER) AS pick_no,
       ride_id, count(*) OVER (PARTITION BY driver_id) AS candidates
FROM (SELECT DISTINCT driver_id, ride_id FROM stored_rides WHERE status = 'completed' AND ride_id <> '')
QUALIFY pick_no <= 5
