SELECT route_id, count(*) AS days,
       regr_slope(avg_delay_seconds, CAST(event_date - DATE '2025-01-31' AS DOUBLE)) AS slope_seconds_per_day,
       regr_r2(avg_delay_seconds, CAST(event_date - DATE '2025-01-31' AS DOUBLE)) AS r2
FROM route_delay_daily
WHERE event_date >= DATE '2025-03-02' - INTERVAL 30 DAY AND avg_delay_seconds IS NOT NULL
GROUP BY route_id
