SELECT route_id, CAST(isodow(event_date) AS INTEGER) AS iso_weekday, count(*) AS days,
       avg(avg_delay_seconds) AS avg_delay_seconds
FROM route_delay_daily
GROUP BY route_id, isodow(event_date)
