SELECT route_id, avg(avg_delay_seconds) AS avg_delay_30d FROM route_delay_daily
WHERE event_date >= DATE '2025-03-02' - INTERVAL 30 DAY GROUP BY route_id
