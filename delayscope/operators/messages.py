"""Tolerant parsing of the two message topics.

Both topics carry one JSON object per record.  Parsing never fails: a record
that is not a JSON object yields NULL payload columns, and a field whose JSON
type does not fit its column is NULL while the other fields are kept (Spark's
permissive ``from_json`` with partial results).

A record is identified by ``(kafka_partition, msg_offset)``; a dump of the
topic may hold the same record twice, so parsers drop such copies.  They
parse first and deduplicate second, so the shuffle carries only the narrow
parsed columns a query actually uses (Catalyst prunes the rest), not the raw
payload text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.jsonfns import is_json_object, parse_objects
from delayscope.functions.timefns import epoch_to_event_time, parse_utc_text, utc_date
from delayscope.schemas import EVENT_PAYLOAD, MINUTE_DELAY_PAYLOAD

RECORD_KEY = ["kafka_partition", "msg_offset"]


def parse_trip_topic(records: DataFrame, unit: str = "s", dedupe: bool = True,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse trip-update topic records against the fixed event schema.

    Returns the record key, every payload field and ``event_time`` (the
    ``timestamp`` read in ``unit``, NULL outside 2000-2100).  ``keep`` names
    extra record columns to carry through (for example ``msg_timestamp``).
    """
    parsed = parse_objects(records, EVENT_PAYLOAD, *RECORD_KEY, *keep).withColumn(
        "event_time", epoch_to_event_time(F.col("timestamp"), unit))
    return parsed.dropDuplicates(RECORD_KEY) if dedupe else parsed


def valid_delay_events(parsed: DataFrame) -> DataFrame:
    """Events usable for delay statistics: a delay, a route and an event time.

    ``event_type`` is deliberately not tested; a zero delay counts.
    """
    return parsed.where(
        F.col("delay_seconds").isNotNull() & F.col("route_id").isNotNull() & F.col("event_time").isNotNull()
    ).select(*RECORD_KEY, "route_id", "trip_id", "stop_id", "delay_seconds", "event_time")


def vehicle_events(parsed: DataFrame) -> DataFrame:
    """Vehicle-position events carried on the shared trip-update topic."""
    return parsed.where(F.col("event_type") == F.lit("vehicle_position")).select(
        *RECORD_KEY, "route_id", "trip_id", "latitude", "longitude", "bearing", "speed", "event_time"
    )


def trip_events(parsed: DataFrame) -> DataFrame:
    """Trip-update events with an event time."""
    return parsed.where((F.col("event_type") == F.lit("trip_update")) & F.col("event_time").isNotNull())


def quarantine_reasons(records: DataFrame, unit: str = "s") -> DataFrame:
    """Records whose payload cannot be used, each with the first reason that applies.

    Reasons in order: ``not_json_object``, ``no_event_type``, ``bad_timestamp``
    (missing, mistyped or out-of-range timestamp) and ``bad_delay`` (a trip
    update whose delay is present but not an integer).  NULL delays and NULL
    routes are not reasons.  ``value`` is kept unchanged.
    """
    with_payload = parse_objects(records, EVENT_PAYLOAD, *RECORD_KEY, "msg_timestamp", "value").withColumn(
        "event_time", epoch_to_event_time(F.col("timestamp"), unit))
    # The second and third looks at the text (object test, raw delay field)
    # sit inside CASE branches, so they run only for the few rows that need
    # them: a parsed event_type proves the text is an object.
    not_object = ~F.coalesce(is_json_object(F.col("value")), F.lit(False))
    raw_delay_present = F.get_json_object(F.col("value"), "$.delay_seconds").isNotNull()
    reason = (
        F.when(F.col("event_type").isNull(),
               F.when(not_object, F.lit("not_json_object")).otherwise(F.lit("no_event_type")))
        .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
        .when(
            (F.col("event_type") == F.lit("trip_update")) & F.col("delay_seconds").isNull(),
            F.when(raw_delay_present, F.lit("bad_delay")),
        )
    )
    return (
        with_payload.select(*RECORD_KEY, "msg_timestamp", reason.alias("reason"), "value")
        .where(F.col("reason").isNotNull())
        .dropDuplicates(RECORD_KEY)
    )


def parse_minute_topic(records: DataFrame, dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse minute-delay topic records into typed windows with their UTC date.

    ``window_start_ts`` is the start text read as a UTC instant (NULL when the
    text has another shape); ``event_date`` is its UTC date, so a window from
    23:59 belongs to the day it starts.  Replayed windows stay separate rows.
    ``keep`` names extra record columns to carry through.
    """
    parsed = (
        parse_objects(records, MINUTE_DELAY_PAYLOAD, *RECORD_KEY, *keep)
        .withColumn("window_start_ts", parse_utc_text(F.col("window_start")))
        .withColumn("event_date", utc_date(F.col("window_start_ts")))
    )
    return parsed.dropDuplicates(RECORD_KEY) if dedupe else parsed
