"""Round-trip and composition laws of queries without a single SQL statement."""

import pytest
from pyspark.sql import functions as F

from delayscope.operators import delays
from delayscope.operators.enrich import attach_route_names
from delayscope.plans import landed_queries as q
from delayscope.schemas import EVENT_PAYLOAD, TRIP_EVENT_FIELDS
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = data_dir() / request.param
    if not (path / "update_messages.parquet").exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def test_event_json_reads_back_to_the_parsed_fields(spark, folder):
    encoded = q.event_json_roundtrip(spark, folder)
    back = encoded.select("kafka_partition", "msg_offset", F.from_json("value", EVENT_PAYLOAD).alias("p")).select(
        "kafka_partition", "msg_offset", *[F.col(f"p.{c}") for c in TRIP_EVENT_FIELDS])
    parsed = q.parse_update_messages(spark, folder).where(F.col("event_type") == "trip_update").select(
        "kafka_partition", "msg_offset", *TRIP_EVENT_FIELDS)
    assert_same_rows(back.collect(), parsed.collect(), "event_json_roundtrip")
    keys = encoded.select(F.json_object_keys("value").alias("k")).distinct().collect()
    assert [sorted(r.k) for r in keys] == [sorted(TRIP_EVENT_FIELDS)]


def test_ingest_writes_exactly_the_flattened_events(spark, folder):
    flat = q.flatten_trip_updates(spark, folder).select(*TRIP_EVENT_FIELDS)
    assert_same_rows(q.ingest_trip_updates(spark, folder).collect(), flat.collect(), "ingest_trip_updates")


def test_feed_to_daily_equals_the_chain(spark, folder):
    events = q.flatten_trip_updates(spark, folder).where(
        F.col("route_id").isNotNull() & F.col("delay_seconds").isNotNull()
    ).select("route_id", "delay_seconds", F.timestamp_seconds("timestamp").alias("event_time"))
    daily = delays.daily_from_minutes(delays.minute_route_delays(events))
    routes = spark.read.parquet(f"{folder}/routes.parquet")
    expected = attach_route_names(daily, routes).select(
        "route_id", "route_short_name", "route_long_name", "avg_delay_seconds", "event_date")
    assert_same_rows(q.feed_to_daily_end_to_end(spark, folder).collect(), expected.collect(), "feed_to_daily")
