"""Named analyses over a folder of landed tables.

Each function takes a session and a folder holding the landed tables
(``feed_snapshots``, ``update_messages``, ``delay_messages``, ``routes``,
``stops``, ``route_delay_daily``, one ``<name>.parquet`` each) and returns a
DataFrame.  Report parameters default to the values a nightly run over the
February 2025 period would use (``AS_OF``); jobs that write put their output
in a fresh folder under the session's shared checkpoint directory and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.jsonfns import encode_json
from delayscope.functions.timefns import look_back_start
from delayscope.operators import (
    audits,
    delays,
    feed,
    forecast,
    messages,
    places,
    reach,
    reports,
    schedule,
    shifts,
    stats,
    vehicles,
    visits,
)
from delayscope.operators.enrich import attach_route_names
from delayscope.plans import ingest_jobs, visit_jobs, warehouse_jobs
from delayscope.schemas import DAILY_COLUMNS, TRIP_EVENT_FIELDS
from delayscope.session import run_folder, use_utc
from delayscope.sources import landed
from delayscope.sources.static import load_routes, stop_coordinates, typed_stops
from delayscope.sources.warehouse import read_warehouse, union_daily_frames
from delayscope.streaming.live_delays import minute_delay_messages

# Report date for the landed period (2025-02-03 to 2025-03-02).
AS_OF = "2025-03-02"
# The nightly build's day and the backfill's range over the landed period.
NIGHTLY_START, NIGHTLY_END = "2025-03-01", "2025-03-02"
BACKFILL_START, BACKFILL_END = "2025-02-03", "2025-03-03"
# The first day whose delays are forecast, and the day whose timetable riders use.
FORECAST_FROM = TRAVEL_DAY = "2025-02-24"


def _updates(spark: SparkSession, folder: str, **kw) -> DataFrame:
    use_utc(spark)
    return messages.parse_trip_topic(landed.read_topic_dump(spark, folder, "update_messages"), **kw)


def _minutes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return messages.parse_minute_topic(landed.read_topic_dump(spark, folder, "delay_messages"))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return landed.read_landed(spark, folder, "route_delay_daily")


def _routes(spark: SparkSession, folder: str) -> DataFrame:
    return landed.read_landed(spark, folder, "routes")


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return feed.decode_snapshots(landed.read_snapshots(spark, folder))


# --- trip-update topic -------------------------------------------------------

def parse_update_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip-update record parsed against the event schema, with its event time."""
    return _updates(spark, folder)


def _valid_events(spark: SparkSession, folder: str, unit: str = "s") -> DataFrame:
    """Valid delay events, each record once; filtering first keeps the rest out of the shuffle."""
    return messages.valid_delay_events(_updates(spark, folder, unit=unit, dedupe=False)).dropDuplicates(messages.RECORD_KEY)


def _vehicle_events(spark: SparkSession, folder: str) -> DataFrame:
    return messages.vehicle_events(_updates(spark, folder, dedupe=False)).dropDuplicates(messages.RECORD_KEY)


def parse_vehicle_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle-position events carried on the trip-update topic."""
    return _vehicle_events(spark, folder)


def valid_delay_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events with a delay, a route and an event time."""
    return _valid_events(spark, folder)


def bad_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable trip-update records with their reason, written to a quarantine folder."""
    use_utc(spark)
    out = run_folder(spark, "message-quarantine")
    messages.quarantine_reasons(landed.read_topic_dump(spark, folder, "update_messages")).write.parquet(out)
    return spark.read.parquet(out)


def minute_route_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay per route per one-minute event-time window."""
    return delays.minute_route_delays(_valid_events(spark, folder))


def minute_route_delay_ms_units(spark: SparkSession, folder: str) -> DataFrame:
    """Minute route means with the event timestamp read as epoch milliseconds."""
    return delays.minute_route_delays(_valid_events(spark, folder, unit="ms"))


def events_daily_route_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean of minute means per route, from trip events."""
    return delays.daily_from_minutes(minute_route_delay(spark, folder))


def slice_top_delayed_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Top five routes over the last 30 days, computed from trip events."""
    daily = events_daily_route_delay(spark, folder)
    return reports.top_delayed_routes(daily, AS_OF, days=30, k=5)


def on_time_rate_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Daily on-time rate of route-days, computed from trip events."""
    return delays.on_time_rate_from_daily(events_daily_route_delay(spark, folder))


def network_trend_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Network mean of route daily means per date, computed from trip events."""
    return delays.network_trend_from_daily(events_daily_route_delay(spark, folder))


def event_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Trip events re-encoded as JSON messages with explicit nulls."""
    trips = _updates(spark, folder).where(F.col("event_type") == F.lit("trip_update"))
    return trips.select("kafka_partition", "msg_offset", encode_json(*TRIP_EVENT_FIELDS).alias("value"))


def minute_delay_message_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Minute means written as minute-delay messages, then read back as the daily build reads them."""
    out = run_folder(spark, "minute-delay-messages")
    minute_delay_messages(minute_route_delay(spark, folder)).write.text(out)
    records = spark.read.text(out).select(
        F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("msg_offset"), "value"
    )
    parsed = messages.parse_minute_topic(records, dedupe=False)
    return parsed.select("window_start_ts", "route_id", "avg_delay_seconds", "event_date")


def route_day_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trip events per route and day, with and without a delay, and distinct trips."""
    return stats.route_day_event_counts(messages.trip_events(_updates(spark, folder)))


def approx_daily_active_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct trips per route and day."""
    return stats.approx_daily_active_trips(messages.trip_events(_updates(spark, folder)))


def approx_route_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile event delay per route and day."""
    return stats.approx_route_delay_quantiles(_valid_events(spark, folder))


def route_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Events per route in one-minute delay buckets."""
    return stats.route_delay_histogram(_valid_events(spark, folder))


def stop_delay_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Ten stops with the highest mean delay among stops with at least 20 events."""
    return places.stop_delay_ranking(_valid_events(spark, folder))


def geo_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean event delay per hour of day and 0.01-degree cell of the stop."""
    stops = stop_coordinates(landed.read_landed(spark, folder, "stops"))
    return places.geo_hour_heatmap(_valid_events(spark, folder), stops)


def vehicle_geo_hour_density(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle positions and mean speed per hour of day and 0.01-degree cell."""
    return places.vehicle_geo_hour_density(_vehicle_events(spark, folder))


def late_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker day, records arriving more than 30 s behind earlier records."""
    return audits.late_event_audit(_updates(spark, folder, keep=("msg_timestamp",)))


def duplicate_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker day, repeated records and repeated payloads on the trip-update topic."""
    use_utc(spark)
    return audits.duplicate_message_audit(landed.read_topic_dump(spark, folder, "update_messages"))


# --- minute-delay topic ------------------------------------------------------

def parse_delay_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every minute-delay record parsed into a typed window with its UTC date."""
    return _minutes(spark, folder)


def daily_route_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean of minute means per route over the whole topic."""
    return delays.daily_route_means(_minutes(spark, folder))


def daily_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Daily route means with route names over the whole topic, not written."""
    return delays.daily_enriched(_minutes(spark, folder), _routes(spark, folder))


def hourly_route_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean of minute means per route and date, written partitioned by date."""
    out = run_folder(spark, "route-delay-hourly")
    hourly = delays.hourly_route_means(_minutes(spark, folder))
    hourly.repartition("event_date").write.partitionBy("event_date").parquet(out)
    return spark.read.parquet(out).select("event_date", "hour_of_day", "route_id", "delay_seconds")


def route_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Route-by-hour mean delay over the last seven days."""
    return delays.route_hour_heatmap(delays.hourly_route_means(_minutes(spark, folder)), AS_OF, days=7)


def network_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Network mean of minute means by hour of day."""
    return delays.network_hour_profile(_minutes(spark, folder))


def minute_replay_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Minute windows sent more than once, and whether the replays disagree."""
    return audits.minute_replay_conflicts(_minutes(spark, folder))


def unmatched_route_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Route ids of the minute topic missing from the routes file."""
    return audits.unmatched_route_ids(_minutes(spark, folder), _routes(spark, folder))


def nightly_daily_build(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly build for one day into a fresh warehouse folder; the partition read back."""
    records = landed.read_topic_dump(spark, folder, "delay_messages")
    return warehouse_jobs.nightly_build(
        spark, records, _routes(spark, folder), run_folder(spark, "warehouse"), NIGHTLY_START, NIGHTLY_END
    )


def daily_build_missing_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly build without a routes file: NULL names, five columns."""
    wh = run_folder(spark, "warehouse")
    routes = load_routes(spark, f"{wh}-static/routes.txt")
    records = landed.read_topic_dump(spark, folder, "delay_messages")
    return warehouse_jobs.nightly_build(spark, records, routes, wh, NIGHTLY_START, NIGHTLY_END)


def daily_rerun_append(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly build run twice in append mode into an empty folder; both copies kept."""
    wh = run_folder(spark, "warehouse")
    records = landed.read_topic_dump(spark, folder, "delay_messages")
    for _ in range(2):
        result = warehouse_jobs.nightly_build(
            spark, records, _routes(spark, folder), wh, NIGHTLY_START, NIGHTLY_END, mode="append"
        )
    return result


# --- warehouse table ---------------------------------------------------------

def recent_route_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Route-days of the last seven days, newest and worst first."""
    return reports.recent_route_delays(_daily(spark, folder), AS_OF, days=7)


def top_delayed_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The five most delayed routes over the last 30 days."""
    return reports.top_delayed_routes(_daily(spark, folder), AS_OF, days=30, k=5)


def period_route_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay per route over the last 30 days."""
    return reports.period_route_delay(_daily(spark, folder), AS_OF, days=30)


def on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of route-days with a mean of at most 60 s."""
    return reports.on_time_rate(_daily(spark, folder))


def on_time_rate_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per route, the share of its days with a mean of at most 60 s."""
    return reports.on_time_rate_by_route(_daily(spark, folder))


def network_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of route daily means per date."""
    return reports.network_trend(_daily(spark, folder))


def worst_route_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The most delayed route of each date."""
    return reports.worst_route_per_day(_daily(spark, folder))


def route_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per route, the last seven days against the seven before."""
    return reports.route_period_comparison(_daily(spark, folder), AS_OF, days=7)


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and number of date partitions of the warehouse table."""
    return reports.table_summary(_daily(spark, folder).select(*DAILY_COLUMNS))


def head_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five rows in date and route order."""
    return reports.head_preview(_daily(spark, folder))


def tail_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Last five rows in date and route order."""
    return reports.tail_preview(_daily(spark, folder))


def chronological_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The whole warehouse table in date and route order."""
    return reports.chronological_listing(_daily(spark, folder))


# --- static files ------------------------------------------------------------

def stops_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Stops with numeric coordinates and location type."""
    return typed_stops(landed.read_landed(spark, folder, "stops"))


# --- feed snapshots ----------------------------------------------------------

def decode_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: decodable or not, and its entity counts."""
    return feed.snapshot_report(_decoded(spark, folder))


def flatten_trip_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Flat trip-update events, one per stop update."""
    return feed.trip_update_events(_decoded(spark, folder))


def delay_resolution_keep_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Flat trip-update events where a set delay of 0 counts."""
    return feed.trip_update_events(_decoded(spark, folder), keep_zero=True)


def flatten_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Flat vehicle-position events, one per vehicle entity."""
    return feed.vehicle_position_events(_decoded(spark, folder))


def snapshot_decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable snapshots with their error, written to a quarantine folder."""
    use_utc(spark)
    out = run_folder(spark, "snapshot-quarantine")
    checked = feed.check_snapshots(landed.read_snapshots(spark, folder))
    feed.undecodable_snapshots(checked).write.parquet(out)
    return spark.read.parquet(out)


def entity_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed kind: snapshots, empty and decodable ones, and entity kinds."""
    use_utc(spark)
    snaps = landed.read_snapshots(spark, folder).withColumn("content_length", F.length("content"))
    return feed.entity_kind_counts(feed.decode_snapshots(snaps))


def stale_snapshot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots repeating the previous snapshot of the same feed byte for byte."""
    return audits.stale_snapshot_audit(landed.read_snapshots(spark, folder))


def _ingest(spark: SparkSession, folder: str, feed_type: str) -> DataFrame:
    use_utc(spark)
    out = run_folder(spark, f"ingest-{feed_type}")
    ingest_jobs.ingest_snapshots(
        spark, landed.read_snapshots(spark, folder), f"{out}/events", f"{out}/quarantine", feed_type
    )
    return ingest_jobs.read_event_messages(spark, f"{out}/events", feed_type)


def ingest_trip_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job with the trip-update feed type; the written messages read back."""
    return _ingest(spark, folder, "trip_updates")


def ingest_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job with the vehicle feed type; the written messages read back."""
    return _ingest(spark, folder, "vehicle_positions")


def feed_to_daily_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots to events to minute means to named daily means, written to a warehouse."""
    use_utc(spark)
    out = run_folder(spark, "feed-to-daily")
    snapshots = landed.read_snapshots(spark, folder)
    feed.undecodable_snapshots(feed.check_snapshots(snapshots)).write.parquet(f"{out}/quarantine")
    events = feed.trip_update_events(feed.decode_snapshots(snapshots)).where(
        F.col("route_id").isNotNull() & F.col("delay_seconds").isNotNull()
    ).select("route_id", "delay_seconds", F.timestamp_seconds("timestamp").alias("event_time"))
    daily = delays.daily_from_minutes(delays.minute_route_delays(events))
    rows = attach_route_names(daily, _routes(spark, folder)).select(*DAILY_COLUMNS)
    rows.repartition("event_date").write.partitionBy("event_date").parquet(f"{out}/warehouse")
    return read_warehouse(spark, f"{out}/warehouse")


# --- further analyses --------------------------------------------------------

def route_delay_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Per route, spread of daily means over the last 30 days."""
    return reports.route_delay_variability(_daily(spark, folder), AS_OF, days=30)


def route_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per route, mean of daily means by ISO day of week."""
    return reports.route_weekday_profile(_daily(spark, folder))


def stop_route_delay_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay per (stop, route) pair with at least 20 events."""
    return places.stop_route_delay_matrix(_valid_events(spark, folder))


def route_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per route, slope of daily mean delay over the last 30 days (seconds per day) and its fit."""
    return reports.route_delay_trend(_daily(spark, folder), AS_OF, days=30)


# --- feed against schedule, and long-running lateness ------------------------

def trip_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and day of the landed period, the share of scheduled trips that the feed reported."""
    return schedule.trip_delivery_rate(
        _updates(spark, folder, dedupe=False), landed.read_landed(spark, folder, "trips"),
        landed.read_landed(spark, folder, "calendar"), BACKFILL_START, BACKFILL_END)


def delay_along_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay per route, direction and stop position, to see where delay builds up."""
    return schedule.delay_along_trip(
        _updates(spark, folder), landed.read_landed(spark, folder, "trips"),
        landed.read_landed(spark, folder, "stop_times"))


def delay_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spells during which a route kept running more than a minute late."""
    return delays.delay_spells(_minutes(spark, folder))


def daily_history_union(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse table and fresh daily means without names, stacked by column name."""
    return union_daily_frames(_daily(spark, folder), delays.daily_route_means(_minutes(spark, folder)))


# --- stop visits, vehicles and riders ----------------------------------------

def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return visits.stop_visit_history(
        _updates(spark, folder, keep=("msg_timestamp",)), landed.read_landed(spark, folder, "trips"),
        landed.read_landed(spark, folder, "stop_times"))


def stop_visit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled and actual arrival of every reported stop visit, written by service date and read back."""
    location = run_folder(spark, "stop-visits")
    visit_jobs.write_visits(_visits(spark, folder), location)
    return visit_jobs.read_visits(spark, location)


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Per stop and pair of routes, planned changes within ten minutes and how many were missed."""
    return visits.missed_connections(_visits(spark, folder), window_seconds=600)


def vehicle_position_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle position with the delay in force for its trip at that moment."""
    return vehicles.vehicle_position_delays(_updates(spark, folder, keep=("msg_timestamp",)))


def vehicle_nearest_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The stop nearest to each vehicle position."""
    return vehicles.vehicle_nearest_stop(parse_vehicle_messages(spark, folder), stops_typed(spark, folder))


def reachable_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Every stop that riders reach within an hour of the busiest stop, leaving at eight."""
    use_utc(spark)
    trips, stop_times, calendar = (landed.read_landed(spark, folder, t) for t in ("trips", "stop_times", "calendar"))
    return reach.reachable_stops(trips, stop_times, calendar, reach.busiest_stop(stop_times), TRAVEL_DAY)


def delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Delays of the last week predicted from the events before it."""
    events = valid_delay_events(spark, folder)
    cut = F.lit(FORECAST_FROM).cast("timestamp")
    return forecast.delay_forecast(events.where(F.col("event_time") < cut), events.where(F.col("event_time") >= cut))


def route_delay_shift(spark: SparkSession, folder: str) -> DataFrame:
    """The date on which each route's delay level changed most."""
    return shifts.route_delay_shift(_daily(spark, folder))


def warehouse_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per date of the warehouse table, missing, repeated, conflicting, unnamed and unknown entries."""
    return audits.warehouse_quality_report(_daily(spark, folder), _routes(spark, folder))


# --- coverage and subtotals --------------------------------------------------

def delay_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean event delay by route, weekday and hour, with every subtotal."""
    return stats.delay_subtotals(_valid_events(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Times longer than an hour during which a route sent nothing."""
    return stats.reporting_gaps(_updates(spark, folder, dedupe=False), gap_minutes=60)


def period_active_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct trips per route over the last seven days, from stored daily summaries."""
    location = run_folder(spark, "trip-sketches")
    events = messages.trip_events(_updates(spark, folder, dedupe=False))
    stats.daily_trip_sketches(events).write.partitionBy("event_date").parquet(location)
    recent = F.col("event_date") >= F.lit(look_back_start(AS_OF, 7))
    return stats.active_trips_of_period(spark.read.parquet(location).where(recent))
