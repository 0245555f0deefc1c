SELECT route_id, route_short_name, route_long_name, avg_delay_seconds, event_date FROM route_delay_daily
ORDER BY event_date NULLS LAST, route_id NULLS LAST
