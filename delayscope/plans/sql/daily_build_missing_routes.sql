WITH rec AS (
  SELECT DISTINCT ON (kafka_partition, msg_offset) kafka_partition, msg_offset, value FROM delay_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM rec
), fields AS (
  SELECT kafka_partition, msg_offset,
    CASE WHEN json_type(j, '$.window_start') = 'VARCHAR' THEN json_extract_string(j, '$.window_start') END AS window_start,
    CASE WHEN json_type(j, '$.window_end') = 'VARCHAR' THEN json_extract_string(j, '$.window_end') END AS window_end,
    CASE WHEN json_type(j, '$.route_id') = 'VARCHAR' THEN json_extract_string(j, '$.route_id') END AS route_id,
    CASE WHEN json_type(j, '$.avg_delay_seconds') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(j, '$.avg_delay_seconds') AS DOUBLE) END AS avg_delay_seconds
  FROM obj
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(window_start, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
                 THEN TRY_CAST(replace(replace(window_start, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS window_start_ts
  FROM fields
), parsed AS (
  SELECT *, CAST(window_start_ts AS DATE) AS event_date FROM typed
)
SELECT route_id, CAST(NULL AS VARCHAR) AS route_short_name, CAST(NULL AS VARCHAR) AS route_long_name,
       avg(avg_delay_seconds) AS avg_delay_seconds, event_date
FROM parsed WHERE event_date >= DATE '2025-03-01' AND event_date < DATE '2025-03-02'
GROUP BY event_date, route_id
