SELECT CAST(timezone('UTC', msg_timestamp) AS DATE) AS broker_date, count(*) AS landed_rows,
       count(DISTINCT (kafka_partition, msg_offset)) AS records,
       count(DISTINCT value) AS distinct_payloads,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN (kafka_partition, msg_offset) END) - count(DISTINCT value) AS repeated_payload_records
FROM update_messages GROUP BY 1
