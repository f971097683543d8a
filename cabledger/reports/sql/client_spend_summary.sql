-- uses: rides
SELECT client_id, count(*) AS rides, sum(fare_amount) AS spend, max(event_date) AS last_day,
       CAST(DATE '2024-01-28' - last_day AS INTEGER) AS days_since, count(DISTINCT driver_id) AS drivers,
       first(driver_id ORDER BY together DESC, driver_id) AS top_driver_id, max(together) AS top_driver_rides
FROM (
    SELECT *, count(*) OVER (PARTITION BY client_id, driver_id) AS together
    FROM rides
    WHERE paid AND event_date <= DATE '2024-01-28'
)
GROUP BY client_id
