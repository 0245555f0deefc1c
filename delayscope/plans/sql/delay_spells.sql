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
), minutes AS (
  SELECT route_id, window_start_ts AS start, avg(avg_delay_seconds) AS delay
  FROM parsed
  WHERE window_start_ts IS NOT NULL AND route_id IS NOT NULL AND avg_delay_seconds IS NOT NULL
  GROUP BY 1, 2
), numbered AS (
  -- Late minutes with equally many on-time minutes before them have none in between.
  SELECT *, count(*) FILTER (delay <= 60) OVER (PARTITION BY route_id ORDER BY start) AS on_time_before FROM minutes
), late AS (
  SELECT *, start - lag(start) OVER (PARTITION BY route_id, on_time_before ORDER BY start) > INTERVAL 30 MINUTE AS gap
  FROM numbered WHERE delay > 60
), spells AS (
  SELECT *, count(*) FILTER (gap) OVER (PARTITION BY route_id, on_time_before ORDER BY start) AS part FROM late
)
SELECT route_id, min(start) AS spell_start, max(start) + INTERVAL 1 MINUTE AS spell_end, count(*) AS late_minutes,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM spells GROUP BY route_id, on_time_before, part
