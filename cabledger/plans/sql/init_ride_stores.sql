SELECT 'rides' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM stored_rides)
UNPIVOT (filled FOR column_name IN (ride_id, driver_id, client_id, status, fare_amount, event_timestamp))
UNION ALL
SELECT 'revenue', column_name, row_count, row_count - filled
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM driver_revenue)
UNPIVOT (filled FOR column_name IN (driver_id, total_rides, total_revenue, calc_date))
