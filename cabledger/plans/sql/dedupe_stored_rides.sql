SELECT *, count(*) AS copies FROM stored_rides GROUP BY ALL
