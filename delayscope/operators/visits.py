"""Stop visits: what the timetable planned for each stop of a trip, and when the vehicle came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.operators.audits import BROKER_ORDER

DAY = 86400
CLOCK = r"^(\d{1,2}):([0-5]\d):([0-5]\d)$"


def clock_seconds(text: Column) -> Column:
    """Seconds after midnight of ``H:MM:SS`` or ``HH:MM:SS``, past 24 hours too; NULL for any other text."""
    part = lambda k: F.regexp_extract(text, CLOCK, k).cast("long")
    return F.when(text.rlike(CLOCK), part(1) * 3600 + part(2) * 60 + part(3))


def stop_visit_history(parsed: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Scheduled and actual arrival of every stop visit that the feed reported.

    An event belongs to the first visit of its trip to its stop, on the service date whose
    scheduled arrival is nearest (the earlier one if two are equally near).  The
    latest event of a visit tells its delay.  ``parsed`` holds each record once, with
    ``msg_timestamp``.  Trips that ``trips`` doesn't know have no route.
    """
    arrival, departure = clock_seconds(F.col("arrival_time")), clock_seconds(F.col("departure_time"))
    planned = stop_times.groupBy("trip_id", "stop_id").agg(F.min(F.struct(
        F.col("stop_sequence").try_cast("int").alias("stop_sequence"),
        F.coalesce(arrival, departure).alias("clock"))).alias("visit"))
    planned = planned.select("trip_id", "stop_id", "visit.*").where("clock IS NOT NULL")
    events = parsed.where("trip_id IS NOT NULL AND stop_id IS NOT NULL AND delay_seconds IS NOT NULL AND event_time IS NOT NULL")
    # Midnights are a day apart, so the nearest one to the event less the clock time is found by rounding.
    days = (F.unix_seconds("event_time") - F.col("clock")) / DAY
    latest = F.max_by("delay_seconds", F.struct("event_time", *BROKER_ORDER))
    visits = (
        events.select("trip_id", "stop_id", "delay_seconds", "event_time", *BROKER_ORDER)
        .join(planned, ["trip_id", "stop_id"])
        .groupBy(F.ceil(days - 0.5).alias("day"), "trip_id", "stop_sequence", "stop_id", "clock")
        .agg(latest.alias("delay_seconds"), F.count(F.lit(1)).alias("reports"))
    )
    scheduled = F.col("day") * DAY + F.col("clock")
    return visits.join(trips.select("trip_id", "route_id"), "trip_id", "left").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("service_date"), "trip_id", "stop_sequence", "stop_id",
        "route_id", F.timestamp_seconds(scheduled).alias("scheduled_arrival"),
        F.timestamp_seconds(scheduled + F.col("delay_seconds")).alias("actual_arrival"), "delay_seconds", "reports")


def missed_connections(visits: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Per stop and pair of routes, planned changes within the window and how many were missed.

    Equal visits of a route are counted together first.  Each group of first visits is then sent to
    the time slot it is in and the next one, so only visits near in time ever meet.
    """
    seconds = lambda c: F.unix_seconds(F.col(c))
    timed = visits.where("route_id IS NOT NULL").groupBy(
        "stop_id", "route_id", seconds("scheduled_arrival").alias("planned"), seconds("actual_arrival").alias("actual")
    ).agg(F.count(F.lit(1)).alias("n"))
    slot = F.floor(F.col("planned") / window_seconds)
    onward = timed.withColumn("slot", slot)
    first = timed.select("stop_id", F.explode(F.array(slot, slot + 1)).alias("slot"),
                         *[F.col(c).alias(f"from_{c}") for c in ("route_id", "planned", "actual", "n")])
    gap, pairs = F.col("planned") - F.col("from_planned"), F.col("n") * F.col("from_n")
    met = first.join(onward, ["stop_id", "slot"]).where(
        (gap > 0) & (gap <= window_seconds) & (F.col("route_id") != F.col("from_route_id")))
    return met.groupBy("stop_id", "from_route_id", F.col("route_id").alias("to_route_id")).agg(
        F.sum(pairs).alias("connections"),
        F.sum(F.when(F.col("from_actual") > F.col("actual"), pairs).otherwise(0)).alias("missed"),
    ).withColumn("missed_rate", F.col("missed") / F.col("connections"))
