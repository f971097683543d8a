-- uses: object_lines, parsed_texts
SELECT *,
       CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d\d-\d\d') AND event_timestamp >= '0001'
            THEN TRY_CAST(left(event_timestamp, 10) AS DATE) END AS event_date
FROM object_lines JOIN parsed_texts USING (text)
WHERE fare_amount > 0 AND ride_id IS NOT NULL AND driver_id IS NOT NULL AND client_id IS NOT NULL
  AND status IS NOT NULL AND event_timestamp IS NOT NULL
