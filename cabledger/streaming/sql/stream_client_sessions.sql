-- uses: timely_messages
WITH marked AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY client_id ORDER BY event_time) + INTERVAL 30 MINUTES AS opens
    FROM timely_messages
)
SELECT client_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (status = 'requested') AS requested,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'cancelled') AS cancelled
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY event_time) AS session FROM marked)
GROUP BY client_id, session
