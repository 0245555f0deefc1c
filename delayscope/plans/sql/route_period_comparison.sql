WITH r AS (
  SELECT route_id,
         avg(CASE WHEN event_date BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' THEN avg_delay_seconds END) AS recent_avg,
         avg(CASE WHEN event_date BETWEEN DATE '2025-02-17' AND DATE '2025-02-23' THEN avg_delay_seconds END) AS previous_avg
  FROM route_delay_daily WHERE event_date BETWEEN DATE '2025-02-17' AND DATE '2025-03-02'
  GROUP BY route_id
)
SELECT route_id, recent_avg, previous_avg, recent_avg - previous_avg AS change FROM r
