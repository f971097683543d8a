-- uses: json_members
-- The ride fields that each object has, with their normal form as text, which is null if they are invalid.
SELECT text, key,
       CASE WHEN key IN ('ride_id', 'status', 'event_timestamp') THEN CASE WHEN type = 'VARCHAR' THEN value END
            WHEN key = 'fare_amount' THEN
                CASE WHEN regexp_full_match(value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                      AND isfinite(TRY_CAST(value AS DOUBLE)) THEN value END
            WHEN regexp_full_match(value, '-?\d+') THEN CAST(TRY_CAST(value AS BIGINT) AS VARCHAR)
            WHEN type = 'DOUBLE' AND digits = 0 THEN '0'
            -- With at most 19 significant digits, a number from 0.1 upwards is exact as this decimal.
            WHEN type = 'DOUBLE' AND digits <= 19 AND exact <> 0 AND exact = floor(exact)
                THEN CAST(TRY_CAST(exact AS BIGINT) AS VARCHAR)
       END AS normal
FROM (
    SELECT *, TRY_CAST(CASE WHEN type = 'DOUBLE' THEN value END AS DECIMAL(38, 19)) AS exact,
           length(trim(regexp_replace(value, '[eE].*|[-.]', '', 'g'), '0')) AS digits
    FROM json_members
)
WHERE key IN ('ride_id', 'driver_id', 'client_id', 'status', 'fare_amount', 'event_timestamp')
