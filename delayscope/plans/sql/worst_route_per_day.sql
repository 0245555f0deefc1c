SELECT event_date, arg_min(route_id, (-avg_delay_seconds, route_id)) AS route_id,
       max(avg_delay_seconds) AS avg_delay_seconds
FROM route_delay_daily WHERE avg_delay_seconds IS NOT NULL GROUP BY event_date
