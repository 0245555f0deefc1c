SELECT event_date, avg(avg_delay_seconds) AS avg_delay_seconds FROM route_delay_daily
GROUP BY event_date ORDER BY event_date
