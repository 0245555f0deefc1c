SELECT count(*) AS row_count, CAST(5 AS INTEGER) AS column_count, count(DISTINCT event_date) AS partition_count
FROM route_delay_daily
