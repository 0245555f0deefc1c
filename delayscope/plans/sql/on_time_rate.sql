SELECT event_date, avg(CASE WHEN avg_delay_seconds <= 60 THEN 1.0 ELSE 0.0 END) AS on_time_rate
FROM route_delay_daily GROUP BY event_date ORDER BY event_date
