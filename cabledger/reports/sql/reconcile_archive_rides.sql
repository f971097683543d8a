-- uses: rides, clean_lines
WITH in_archive AS (
    SELECT ride_id, driver_id, client_id, status, fare_amount, event_timestamp, event_date FROM clean_lines
),
in_table AS (SELECT ride_id, driver_id, client_id, status, fare_amount, event_timestamp, event_date FROM rides)
SELECT event_date, count(*) FILTER (side = 'archive') AS archived, count(*) FILTER (side = 'table') AS stored,
       count(*) FILTER (side = 'both') AS matched, archived - matched AS only_archived, stored - matched AS only_stored
FROM (
    SELECT event_date, 'archive' AS side FROM in_archive
    UNION ALL SELECT event_date, 'table' FROM in_table
    UNION ALL SELECT event_date, 'both' FROM (FROM in_archive INTERSECT ALL FROM in_table)
)
WHERE event_date BETWEEN DATE '2024-01-22' AND DATE '2024-01-28'
GROUP BY event_date
