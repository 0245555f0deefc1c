WITH ordered AS (
  SELECT snapshot_id, feed_kind, fetched_at, content,
         lag(snapshot_id) OVER w AS previous_snapshot_id,
         lag(fetched_at) OVER w AS previous_fetched_at,
         lag(content) OVER w AS previous_content
  FROM feed_snapshots
  WINDOW w AS (PARTITION BY feed_kind ORDER BY fetched_at, snapshot_id)
)
SELECT snapshot_id, feed_kind, fetched_at, previous_snapshot_id, fetched_at - previous_fetched_at AS seconds_since_previous
FROM ordered
WHERE octet_length(content) > 0 AND content = previous_content
