SELECT *
FROM (
    SELECT object_name, written_at,
           CAST(generate_subscripts(string_split(body, chr(10)), 1) AS INTEGER) AS line_no,
           unnest(string_split(body, chr(10))) AS text
    FROM archive_objects
)
WHERE text <> ''
