-- uses: rides
SELECT event_date, n AS rides, mean_fare, fares[1] AS min_fare, fares[(50 * n + 99) // 100] AS p50,
       fares[(90 * n + 99) // 100] AS p90, fares[(99 * n + 99) // 100] AS p99, fares[n] AS max_fare
FROM (
    SELECT event_date, count(*) AS n, avg(fare_amount) AS mean_fare, list_sort(list(fare_amount)) AS fares
    FROM rides
    WHERE paid AND event_date IS NOT NULL
    GROUP BY event_date
)
