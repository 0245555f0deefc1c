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
), visits AS (
  SELECT trip_id, stop_id, min(CAST(stop_sequence AS INTEGER)) AS stop_sequence FROM stop_times GROUP BY 1, 2
)
SELECT t.route_id, t.direction_id, stop_sequence, count(*) AS event_count, avg(delay_seconds) AS avg_delay_seconds
FROM parsed JOIN visits USING (trip_id, stop_id) JOIN trips t USING (trip_id)
WHERE delay_seconds IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2, 3
