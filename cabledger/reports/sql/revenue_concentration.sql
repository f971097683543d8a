SELECT driver_id, revenue, row_number() OVER ranking AS place, place / count(*) OVER () AS driver_share,
       CAST(sum(revenue) OVER ranking AS DOUBLE) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (
    SELECT driver_id, CAST(sum(coalesce(total_revenue, 0)) AS DECIMAL(28, 2)) AS revenue
    FROM driver_revenue
    GROUP BY driver_id
)
WINDOW ranking AS (ORDER BY revenue DESC, driver_id)
