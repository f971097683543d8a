SELECT *, DATE '2024-01-15' AS event_date
FROM stored_rides
WHERE status = 'completed' AND starts_with(event_timestamp, '2024-01-15')
