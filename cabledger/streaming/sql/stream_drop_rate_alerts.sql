-- uses: parsed_messages
SELECT time_bucket(INTERVAL 15 MINUTES, broker_time) AS window_start, count(*) AS messages,
       count(*) FILTER (NOT clean) AS dropped, dropped / messages AS drop_rate, dropped * 10 > messages AS alert
FROM parsed_messages
GROUP BY window_start
