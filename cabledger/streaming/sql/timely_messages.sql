-- uses: clean_messages
SELECT *
FROM clean_messages
WHERE event_time BETWEEN broker_time - INTERVAL 2 HOURS AND broker_time + INTERVAL 2 HOURS
