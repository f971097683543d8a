-- uses: message_texts, parsed_texts
SELECT *,
       coalesce(fare_amount > 0 AND ride_id IS NOT NULL AND driver_id IS NOT NULL AND client_id IS NOT NULL
                AND status IS NOT NULL AND event_timestamp IS NOT NULL, false) AS clean
FROM message_texts LEFT JOIN parsed_texts USING (text)
