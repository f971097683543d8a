WITH RECURSIVE links AS (
    SELECT driver_id, client_id
    FROM stored_rides
    WHERE status = 'completed' AND ride_id <> ''
    GROUP BY driver_id, client_id
    HAVING count(DISTINCT ride_id) >= 5
),
edges AS (
    SELECT 'driver' AS member_type, driver_id AS member_id, 'client' AS other_type, client_id AS other_id FROM links
    UNION ALL
    SELECT 'client', client_id, 'driver', driver_id FROM links
),
reached AS (
    SELECT 'client' AS member_type, client_id AS member_id, min(driver_id) AS origin FROM links GROUP BY client_id
    UNION
    SELECT other_type, other_id, origin
    FROM reached JOIN edges USING (member_type, member_id)
    WHERE other_type = 'client' OR other_id >= origin
)
SELECT *, count(*) FILTER (member_type = 'driver') OVER (PARTITION BY group_id) AS group_drivers,
       count(*) FILTER (member_type = 'client') OVER (PARTITION BY group_id) AS group_clients
FROM (SELECT member_type, member_id, min(origin) AS group_id FROM reached GROUP BY member_type, member_id)
