-- uses: message_texts, message_lines, object_lines
-- Every distinct text that is exactly one JSON value, and whether it needs a bare NaN or Infinity for that.
-- DuckDB also accepts trailing commas and several spellings of infinity and NaN, so those are looked for.
SELECT text, json_type(text) AS type, contains(bare, 'NaN') AS has_nan, contains(bare, 'Infinity') AS has_infinity
FROM (
    SELECT CASE WHEN json_valid(text) THEN text END AS text, regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g') AS bare
    FROM (
        SELECT text FROM message_texts
        UNION SELECT line FROM message_lines
        UNION SELECT text FROM object_lines
        UNION SELECT body FROM ride_requests
    )
)
WHERE text IS NOT NULL
  AND NOT regexp_matches(regexp_replace(replace(bare, '-NaN', 'nan'), 'NaN|Infinity', '0', 'g'),
                         '(?i),\s*[\]}]|inf|nan')
