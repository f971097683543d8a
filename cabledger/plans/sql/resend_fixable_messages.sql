-- uses: parsed_messages, valid_events
SELECT valid.* EXCLUDE (text) REPLACE (coalesce(TRY_CAST(valid.fare_amount AS FLOAT), FLOAT 'inf') AS fare_amount)
FROM parsed_messages JOIN valid_events AS valid USING (text)
WHERE NOT clean AND coalesce(TRY_CAST(valid.fare_amount AS FLOAT), valid.fare_amount) > 0
  AND TRY_CAST(valid.driver_id AS INTEGER) IS NOT NULL AND TRY_CAST(valid.client_id AS INTEGER) IS NOT NULL
