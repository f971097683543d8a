-- uses: parsed_messages
SELECT *,
       CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d\d-\d\d') AND event_timestamp >= '0001'
            THEN TRY_CAST(left(event_timestamp, 10) AS DATE) END AS event_date,
       CASE WHEN regexp_matches(event_timestamp, '^.{10}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN event_date + TRY_CAST(substr(event_timestamp, 12, 8) AS TIME) END AS event_time
FROM parsed_messages
WHERE clean
