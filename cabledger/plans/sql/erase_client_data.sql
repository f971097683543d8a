-- uses: rides, object_lines, parsed_texts
SELECT store, unit, count(*) FILTER (NOT is_erased) AS kept, count(*) FILTER (is_erased) AS erased
FROM (
    SELECT 'rides' AS store, coalesce(CAST(event_date AS VARCHAR), 'undated') AS unit,
           client_id IN (3, 5, 120) AS is_erased
    FROM rides
    UNION ALL
    SELECT 'archive', object_name,
           coalesce(client_id IN (3, 5, 120), false) OR regexp_matches(text, '"client_id": *"?(3|5|120)(\D|$)')
    FROM object_lines LEFT JOIN parsed_texts USING (text)
)
GROUP BY ALL
