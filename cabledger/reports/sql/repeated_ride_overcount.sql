-- uses: rides
SELECT driver_id, event_date AS calc_date, count(*) AS surplus_rides, sum(fare_amount) AS surplus_revenue
FROM (
    SELECT *
    FROM rides
    WHERE paid AND event_date IS NOT NULL AND ride_id <> ''
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY event_timestamp, driver_id, fare_amount) > 1
)
GROUP BY driver_id, event_date
