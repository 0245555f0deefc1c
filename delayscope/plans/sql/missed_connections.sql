WITH rec AS (
  SELECT DISTINCT ON (kafka_partition, msg_offset) kafka_partition, msg_offset, msg_timestamp, value
  FROM update_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM rec
), fields AS (
  SELECT kafka_partition, msg_offset, msg_timestamp,
    CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
    CASE WHEN json_type(j, '$.route_id') = 'VARCHAR' THEN json_extract_string(j, '$.route_id') END AS route_id,
    CASE WHEN json_type(j, '$.trip_id') = 'VARCHAR' THEN json_extract_string(j, '$.trip_id') END AS trip_id,
    CASE WHEN json_type(j, '$.stop_id') = 'VARCHAR' THEN json_extract_string(j, '$.stop_id') END AS stop_id,
    CASE WHEN json_type(j, '$.delay_seconds') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(j, '$.delay_seconds') AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(j, '$.delay_seconds') AS INTEGER) END AS delay_seconds,
    CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.longitude') AS DOUBLE) END AS longitude,
    CASE WHEN json_type(j, '$.bearing') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.bearing') AS DOUBLE) END AS bearing,
    CASE WHEN json_type(j, '$.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.speed') AS DOUBLE) END AS speed,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS "timestamp"
  FROM obj
), parsed AS (
  SELECT *, CASE WHEN "timestamp" >= 946684800 AND "timestamp" < 4102444800
                 THEN make_timestamp("timestamp" * 1000000) END AS event_time
  FROM fields
), planned AS (
  SELECT DISTINCT ON (trip_id, stop_id) trip_id, stop_id, CAST(stop_sequence AS INTEGER) AS stop_sequence,
    coalesce(CASE WHEN regexp_full_match(arrival_time, '\d{1,2}:[0-5]\d:[0-5]\d') THEN CAST(split_part(arrival_time, ':', 1) AS INT) * 3600 + CAST(split_part(arrival_time, ':', 2) AS INT) * 60 + CAST(split_part(arrival_time, ':', 3) AS INT) END,
             CASE WHEN regexp_full_match(departure_time, '\d{1,2}:[0-5]\d:[0-5]\d') THEN CAST(split_part(departure_time, ':', 1) AS INT) * 3600 + CAST(split_part(departure_time, ':', 2) AS INT) * 60 + CAST(split_part(departure_time, ':', 3) AS INT) END) AS clock
  FROM stop_times ORDER BY trip_id, stop_id, CAST(stop_sequence AS INTEGER)
), dated AS (
  SELECT e.*, stop_sequence, d + to_seconds(clock) AS scheduled_arrival, CAST(d AS DATE) AS service_date
  FROM parsed e JOIN planned USING (trip_id, stop_id), LATERAL (
    SELECT unnest(generate_series(date_trunc('day', event_time) - INTERVAL 4 DAY, date_trunc('day', event_time) + INTERVAL 2 DAY, INTERVAL 1 DAY)) AS d)
  WHERE clock IS NOT NULL AND delay_seconds IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, msg_offset
                             ORDER BY abs(epoch(event_time) - epoch(d + to_seconds(clock))), d) = 1
), history AS (
  SELECT service_date, trip_id, stop_sequence, any_value(stop_id) AS stop_id, any_value(route) AS route_id,
    any_value(scheduled_arrival) AS scheduled_arrival,
    arg_max(delay_seconds, (event_time, msg_timestamp, kafka_partition, msg_offset)) AS delay_seconds, count(*) AS reports
  FROM dated LEFT JOIN (SELECT trip_id, route_id AS route FROM trips) USING (trip_id) GROUP BY 1, 2, 3
), seen AS (
  SELECT service_date, trip_id, stop_sequence, stop_id, route_id, scheduled_arrival,
    scheduled_arrival + to_seconds(delay_seconds) AS actual_arrival, delay_seconds, reports
  FROM history
)
SELECT a.stop_id, a.route_id AS from_route_id, b.route_id AS to_route_id, count(*) AS connections,
  count(*) FILTER (a.actual_arrival > b.actual_arrival) AS missed,
  count(*) FILTER (a.actual_arrival > b.actual_arrival) / count(*) AS missed_rate
FROM seen a JOIN seen b ON a.stop_id = b.stop_id AND a.route_id <> b.route_id
  AND b.scheduled_arrival > a.scheduled_arrival AND b.scheduled_arrival <= a.scheduled_arrival + INTERVAL 10 MINUTE
GROUP BY 1, 2, 3
