-- uses: rides
WITH steps AS (
    SELECT min(event_time) FILTER (status = 'requested') AS asked,
           date_diff('second', asked, min(event_time) FILTER (status = 'en_route')) AS wait,
           bool_or(status = 'completed') AS done, bool_or(status = 'cancelled') AS lost
    FROM rides
    WHERE event_time IS NOT NULL AND ride_id <> ''
    GROUP BY ride_id
)
SELECT CAST(asked AS DATE) AS request_date, count(*) AS requested, count(wait) AS en_route,
       count(*) FILTER (done) AS completed, count(*) FILTER (lost) AS cancelled,
       count(*) FILTER (NOT done AND NOT lost) AS unclosed,
       list_sort(list(wait) FILTER (wait >= 0))[(count(*) FILTER (wait >= 0) + 1) // 2] AS median_wait_seconds
FROM steps
WHERE asked IS NOT NULL
GROUP BY request_date
