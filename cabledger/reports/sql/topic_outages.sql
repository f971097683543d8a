SELECT lag(broker_time) OVER (ORDER BY broker_time) AS silent_since, broker_time AS resumed_at,
       count(*) OVER (PARTITION BY date_trunc('second', broker_time)) AS backlog
FROM ride_messages
QUALIFY resumed_at > silent_since + INTERVAL 1 HOUR
