-- uses: accepted_requests
WITH stored AS (
    SELECT *,
           coalesce(TRY_CAST(fare_amount AS FLOAT), sign(fare_amount) * FLOAT 'inf') AS fare,
           CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d\d-\d\d') AND event_timestamp >= '0001'
                THEN TRY_CAST(left(event_timestamp, 10) AS DATE) END AS calc_date
    FROM accepted_requests
    WHERE TRY_CAST(driver_id AS INTEGER) IS NOT NULL AND TRY_CAST(client_id AS INTEGER) IS NOT NULL
)
SELECT driver_id,
       CAST(count(*) AS INTEGER) AS total_rides,
       TRY_CAST(printf('%.30f', TRY_CAST(sum(fare) AS FLOAT)) AS DECIMAL(18, 2)) AS total_revenue,
       calc_date
FROM stored
WHERE fare > 0 AND status = 'completed' AND calc_date IS NOT NULL
GROUP BY driver_id, calc_date
