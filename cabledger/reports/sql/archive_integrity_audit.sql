-- uses: object_lines, json_values
WITH counts AS (
    SELECT object_name, count(*) AS all_lines, count(*) - count(type) FILTER (NOT has_infinity) AS broken
    FROM object_lines LEFT JOIN json_values USING (text)
    GROUP BY object_name
)
SELECT object_name, CAST(coalesce(all_lines, 0) AS INTEGER) AS lines,
       CAST(coalesce(broken, 0) AS INTEGER) AS broken_lines,
       lines = 50 AND broken_lines = 0 AS sound,
       CASE WHEN body <> '' THEN nullif(min(object_name) OVER (PARTITION BY body), object_name) END AS copy_of
FROM archive_objects LEFT JOIN counts USING (object_name)
