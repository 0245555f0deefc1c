WITH period AS (
  SELECT route_id, avg(avg_delay_seconds) AS avg_delay_30d FROM route_delay_daily
  WHERE event_date >= DATE '2025-03-02' - INTERVAL 30 DAY GROUP BY route_id
)
SELECT CAST(row_number() OVER (ORDER BY avg_delay_30d DESC NULLS LAST, route_id) AS INTEGER) AS rank,
       route_id, avg_delay_30d
FROM period ORDER BY avg_delay_30d DESC NULLS LAST, route_id LIMIT 5
