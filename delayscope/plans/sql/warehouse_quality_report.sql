WITH dates AS (
  SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM route_delay_daily
), names AS (
  SELECT route_id, bool_or(coalesce(route_short_name, route_long_name) IS NOT NULL) AS named FROM routes GROUP BY 1
), entries AS (
  SELECT d.*, named, row_number() OVER (
    PARTITION BY event_date, route_id, route_short_name, route_long_name, avg_delay_seconds) AS copy
  FROM route_delay_daily d LEFT JOIN names USING (route_id)
), conflicts AS (
  SELECT event_date, count(*) AS n FROM (
    SELECT event_date, route_id FROM route_delay_daily GROUP BY 1, 2 HAVING count(DISTINCT avg_delay_seconds) > 1) GROUP BY 1
)
SELECT event_date, count(route_id) AS row_count,
  count(*) FILTER (route_id IS NOT NULL AND avg_delay_seconds IS NULL) AS null_means,
  count(*) FILTER (route_id IS NOT NULL AND named IS NULL) AS unknown_routes,
  count(*) FILTER (named AND route_short_name IS NULL AND route_long_name IS NULL) AS unnamed_rows,
  count(*) FILTER (copy > 1) AS repeated_rows, coalesce(any_value(c.n), 0) AS conflicting_routes
FROM dates LEFT JOIN entries USING (event_date) LEFT JOIN conflicts c USING (event_date)
GROUP BY 1
