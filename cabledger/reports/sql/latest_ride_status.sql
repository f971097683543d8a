-- uses: rides
SELECT ride_id, driver_id, status, event_time AS status_time, count(*) OVER (PARTITION BY ride_id) AS events
FROM rides
WHERE event_time IS NOT NULL AND ride_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY ride_id
    ORDER BY event_time DESC, list_position(['completed', 'cancelled', 'en_route', 'requested'], status) NULLS LAST,
             status, driver_id
) = 1
