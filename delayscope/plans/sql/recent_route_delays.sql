SELECT event_date, route_id, avg_delay_seconds FROM route_delay_daily
WHERE event_date >= DATE '2025-03-02' - INTERVAL 7 DAY
ORDER BY event_date DESC, avg_delay_seconds DESC NULLS LAST, route_id
