"""Ingest: landed feed snapshots to flat JSON event messages.

Decodes every snapshot, flattens the chosen feed type, encodes one JSON
object per event (NULLs explicit, messages unkeyed) and writes them to a
message folder or a Kafka topic.  Undecodable snapshots go to a quarantine
folder with their error and leave all other events unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.jsonfns import encode_json
from delayscope.operators.feed import (
    check_snapshots,
    decode_snapshots,
    trip_update_events,
    undecodable_snapshots,
    vehicle_position_events,
)
from delayscope.schemas import EVENT_PAYLOAD, TRIP_EVENT_FIELDS, VEHICLE_EVENT_FIELDS

FEED_TYPES = ("trip_updates", "vehicle_positions")


def event_fields(feed_type: str) -> list[str]:
    if feed_type not in FEED_TYPES:
        raise ValueError(f"feed_type must be one of {FEED_TYPES}, not {feed_type!r}")
    return TRIP_EVENT_FIELDS if feed_type == "trip_updates" else VEHICLE_EVENT_FIELDS


def flatten(decoded: DataFrame, feed_type: str = "trip_updates", keep_zero: bool = False) -> DataFrame:
    """The events of one feed type, as the ingest job emits them."""
    if feed_type == "trip_updates":
        events = trip_update_events(decoded, keep_zero)
    else:
        events = vehicle_position_events(decoded)
    return events.select(*event_fields(feed_type))


def event_messages(events: DataFrame, feed_type: str = "trip_updates") -> DataFrame:
    """One ``value`` column of JSON text per event, keys in the event order."""
    return events.select(encode_json(*event_fields(feed_type)).alias("value"))


def write_messages(messages: DataFrame, sink: str, mode: str = "append") -> None:
    """Write ``value`` messages to a folder of text files or to ``kafka://host:port/topic``.

    The Kafka form needs the Kafka connector on the classpath.
    """
    if sink.startswith("kafka://"):
        servers, topic = sink[len("kafka://"):].split("/", 1)
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    else:
        messages.write.mode(mode).text(sink)


def read_event_messages(spark: SparkSession, folder: str, feed_type: str = "trip_updates") -> DataFrame:
    """Event messages read back with the topic's parsing rules."""
    payload = F.from_json(F.col("value"), EVENT_PAYLOAD).alias("p")
    return spark.read.text(folder).select(payload).select(
        *[F.col(f"p.{name}").alias(name) for name in event_fields(feed_type)]
    )


def ingest_snapshots(spark: SparkSession, snapshots: DataFrame, events_sink: str, quarantine_folder: str,
                     feed_type: str = "trip_updates", keep_zero: bool = False, mode: str = "append") -> None:
    """Write the event messages of all snapshots, and those that can't be decoded to the quarantine.

    Each write reads the landed bytes itself, so no copy of the decoded input is kept.
    """
    events = flatten(decode_snapshots(snapshots), feed_type, keep_zero)
    write_messages(event_messages(events, feed_type), events_sink, mode)
    undecodable_snapshots(check_snapshots(snapshots)).write.mode(mode).parquet(quarantine_folder)
