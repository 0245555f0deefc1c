SELECT route_id, count(*) AS days, avg(avg_delay_seconds) AS mean_daily,
       stddev_samp(avg_delay_seconds) AS stddev_daily, min(avg_delay_seconds) AS min_daily,
       max(avg_delay_seconds) AS max_daily, max(avg_delay_seconds) - min(avg_delay_seconds) AS spread
FROM route_delay_daily
WHERE event_date >= DATE '2025-03-02' - INTERVAL 30 DAY AND avg_delay_seconds IS NOT NULL
GROUP BY route_id
