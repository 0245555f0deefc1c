"""The fixed schemas of every dataset the pipeline reads or writes.

Identifiers are always text (``007`` must survive), delays are signed
seconds, event times are epoch seconds in the messages and ``TimestampType``
once parsed.
"""

from pyspark.sql import types as T

# Trip-update topic payload: one JSON object per event.  Vehicle-position
# events share the topic, so their measures are part of the same schema.
EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("delay_seconds", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("bearing", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# The six keys of a trip-update event message, in the order they are written.
TRIP_EVENT_FIELDS = ["event_type", "route_id", "trip_id", "stop_id", "delay_seconds", "timestamp"]

# The eight keys of a vehicle-position event message.
VEHICLE_EVENT_FIELDS = [
    "event_type", "route_id", "trip_id", "latitude", "longitude", "bearing", "speed", "timestamp",
]

# Minute-delay topic payload: window bounds travel as text.
MINUTE_DELAY_PAYLOAD = T.StructType(
    [
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("avg_delay_seconds", T.DoubleType()),
    ]
)

# A topic record as landed from the broker (or read from Kafka and renamed).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# A landed feed snapshot: the raw protobuf bytes and the time of the fetch.
SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("feed_kind", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("fetched_at", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# The daily warehouse table; event_date is the partition column.
DAILY_DATA_COLUMNS = ["route_id", "route_short_name", "route_long_name", "avg_delay_seconds"]
DAILY_COLUMNS = DAILY_DATA_COLUMNS + ["event_date"]
DAILY = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("route_short_name", T.StringType()),
        T.StructField("route_long_name", T.StringType()),
        T.StructField("avg_delay_seconds", T.DoubleType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Static routes file columns used for enrichment (all text).
ROUTE_NAME_COLUMNS = ["route_id", "route_short_name", "route_long_name"]

# Static stops file columns (all text as read from CSV).
STOPS_TEXT = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in [
            "stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon",
            "zone_id", "location_type", "parent_station",
        ]
    ]
)
