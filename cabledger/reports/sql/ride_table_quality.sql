-- uses: rides
SELECT check_name, checked, failed
FROM (
    SELECT count(*) AS checked,
           count(*) FILTER (ride_id = '') AS empty_ride_id,
           count(*) FILTER (driver_id < 1 OR client_id < 1) AS id_not_positive,
           count(*) FILTER (status NOT IN ('requested', 'en_route', 'completed', 'cancelled')) AS unknown_status,
           count(*) FILTER (NOT isfinite(fare_amount)) AS fare_not_finite,
           count(*) FILTER (isfinite(fare_amount) AND (fare_amount < 5 OR fare_amount > 1000)) AS fare_out_of_range,
           count(*) FILTER (event_date IS NULL) AS no_day,
           count(*) - count(DISTINCT (ride_id, driver_id, client_id, status, fare_amount, event_timestamp))
               AS repeated_row
    FROM rides
)
UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (checked))))
