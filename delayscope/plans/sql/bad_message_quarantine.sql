WITH rec AS (
  SELECT DISTINCT ON (kafka_partition, msg_offset) kafka_partition, msg_offset, msg_timestamp, value
  FROM update_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM rec
), fields AS (
  SELECT kafka_partition, msg_offset, msg_timestamp, value, j,
    CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS ts,
    json_type(j, '$.delay_seconds') AS delay_type,
    TRY_CAST(json_extract_string(j, '$.delay_seconds') AS BIGINT) AS delay_number
  FROM obj
), reasons AS (
  SELECT kafka_partition, msg_offset, msg_timestamp, value,
    CASE
      WHEN j IS NULL THEN 'not_json_object'
      WHEN event_type IS NULL THEN 'no_event_type'
      WHEN ts IS NULL OR ts < 946684800 OR ts >= 4102444800 THEN 'bad_timestamp'
      WHEN event_type = 'trip_update' AND delay_type IS NOT NULL AND delay_type <> 'NULL'
           AND NOT (delay_type IN ('BIGINT', 'UBIGINT') AND delay_number BETWEEN -2147483648 AND 2147483647)
        THEN 'bad_delay'
    END AS reason
  FROM fields
)
SELECT kafka_partition, msg_offset, msg_timestamp, reason, value FROM reasons WHERE reason IS NOT NULL
