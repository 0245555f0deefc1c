SELECT route_id, count(*) AS days, sum(CASE WHEN avg_delay_seconds <= 60 THEN 1 ELSE 0 END) AS on_time_days,
       sum(CASE WHEN avg_delay_seconds <= 60 THEN 1 ELSE 0 END) / count(*) AS on_time_rate
FROM route_delay_daily GROUP BY route_id
