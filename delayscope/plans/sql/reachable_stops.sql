WITH RECURSIVE busiest AS (
  SELECT stop_id FROM (SELECT DISTINCT trip_id, stop_sequence, stop_id FROM stop_times)
  GROUP BY 1 ORDER BY count(*) DESC, stop_id LIMIT 1
), clocks AS (
  SELECT DISTINCT trip_id, stop_id, CAST(stop_sequence AS INTEGER) AS position,
    CASE WHEN regexp_full_match(arrival_time, '\d{1,2}:[0-5]\d:[0-5]\d') THEN CAST(split_part(arrival_time, ':', 1) AS INT) * 3600 + CAST(split_part(arrival_time, ':', 2) AS INT) * 60 + CAST(split_part(arrival_time, ':', 3) AS INT) END AS a,
    CASE WHEN regexp_full_match(departure_time, '\d{1,2}:[0-5]\d:[0-5]\d') THEN CAST(split_part(departure_time, ':', 1) AS INT) * 3600 + CAST(split_part(departure_time, ':', 2) AS INT) * 60 + CAST(split_part(departure_time, ':', 3) AS INT) END AS d
  FROM stop_times
), calls AS (
  SELECT trip_id, stop_id, position, coalesce(a, d) AS arrives, coalesce(d, a) AS departs
  FROM clocks JOIN trips USING (trip_id) JOIN calendar USING (service_id)
  WHERE coalesce(a, d) IS NOT NULL AND monday = '1' AND '20250224' BETWEEN start_date AND end_date
), rides AS (
  SELECT b.stop_id AS board, b.departs, e.stop_id AS leave, min(e.arrives) AS arrives
  FROM calls b JOIN calls e ON b.trip_id = e.trip_id AND e.position > b.position AND e.arrives >= b.departs
  WHERE b.departs >= 28800 AND e.arrives <= 32400 GROUP BY 1, 2, 3
), reached AS (
  SELECT stop_id, 28800 AS second FROM busiest
  UNION
  SELECT leave, arrives FROM reached JOIN rides ON board = reached.stop_id AND departs >= second
)
SELECT stop_id, min(second) - 28800 AS travel_seconds FROM reached GROUP BY 1
