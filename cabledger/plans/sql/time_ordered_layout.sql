-- uses: rides
SELECT event_date, count(*) AS rides, min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM rides
GROUP BY event_date
