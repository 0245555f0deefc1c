SELECT route_id, route_short_name, route_long_name, avg_delay_seconds, event_date FROM route_delay_daily
ORDER BY event_date NULLS FIRST, route_id NULLS FIRST, route_short_name NULLS FIRST, route_long_name NULLS FIRST,
         avg_delay_seconds NULLS FIRST
LIMIT 5
