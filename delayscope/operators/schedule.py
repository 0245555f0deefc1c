"""The feed held against the static schedule: which trips reported, where delay builds up, which references are broken."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.timefns import as_date, utc_date

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Column of a schedule file -> the file and column where its value must exist.
REFERENCES = {
    "routes": {"agency_id": ("agency", "agency_id")},
    "stops": {"parent_station": ("stops", "stop_id")},
    "trips": {"route_id": ("routes", "route_id"), "service_id": ("calendar", "service_id")},
    "stop_times": {"trip_id": ("trips", "trip_id"), "stop_id": ("stops", "stop_id")},
}


def service_dates(calendar: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """(service_id, service_date) for each date of ``[start, end)`` on which a service runs."""
    last = as_date(end) - dt.timedelta(days=1)
    day, text = F.col("service_date"), F.date_format("service_date", "yyyyMMdd")
    runs = F.get(F.array(*WEEKDAYS), F.weekday(day)) == "1"
    return (
        calendar.withColumn("service_date", F.explode(F.sequence(F.lit(as_date(start)), F.lit(last))))
        .where(runs & (text >= F.col("start_date")) & (text <= F.col("end_date")))
        .select("service_id", "service_date").distinct()
    )


def trip_delivery_rate(parsed: DataFrame, trips: DataFrame, calendar: DataFrame,
                       start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Per date of ``[start, end)`` and route, scheduled trips and how many of them any event names that day.

    Trips are counted per route and service before they meet the dates, so no
    row per trip and date is made for trips that never reported.
    """
    running = service_dates(calendar, start, end)
    key = ["service_date", "route_id"]
    scheduled = (
        trips.groupBy("route_id", "service_id").agg(F.count(F.lit(1)).alias("n"))
        .join(running, "service_id").groupBy(*key).agg(F.sum("n").alias("scheduled_trips"))
    )
    seen = parsed.select("trip_id", utc_date(F.col("event_time")).alias("service_date")).where(
        F.col("trip_id").isNotNull() & (F.col("service_date") >= F.lit(as_date(start)))
        & (F.col("service_date") < F.lit(as_date(end)))).distinct()
    reported = (
        seen.join(trips.select("trip_id", "route_id", "service_id"), "trip_id")
        .join(running, ["service_id", "service_date"]).groupBy(*key).agg(F.count(F.lit(1)).alias("reported_trips"))
    )
    return (
        scheduled.join(reported, key, "left").fillna(0, ["reported_trips"])
        .select(*key, "scheduled_trips", "reported_trips",
                (F.col("reported_trips") / F.col("scheduled_trips")).alias("delivery_rate"))
    )


def delay_along_trip(parsed: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Mean delay per route, direction and position along the trip.

    An event of a stop that its trip serves twice counts at the first visit.
    Events are summed per trip and stop before the joins.  ``parsed`` holds
    each record once.
    """
    at_stops = (
        parsed.where("trip_id IS NOT NULL AND stop_id IS NOT NULL AND delay_seconds IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("trip_id", "stop_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("delay_seconds").alias("total"))
    )
    visits = stop_times.groupBy("trip_id", "stop_id").agg(
        F.min(F.col("stop_sequence").try_cast("int")).alias("stop_sequence"))
    return (
        at_stops.join(visits, ["trip_id", "stop_id"])
        .join(trips.select("trip_id", "route_id", "direction_id"), "trip_id")
        .groupBy("route_id", "direction_id", "stop_sequence")
        .agg(F.sum("n").alias("event_count"), (F.sum("total") / F.sum("n")).alias("avg_delay_seconds"))
    )


def reference_report(files: dict[str, DataFrame]) -> DataFrame:
    """Rows of each schedule file, and those with a reference that leads nowhere.

    References to a file that is absent aren't checked.  Rows are counted per
    distinct set of references first, so popular stops and trips don't skew
    the joins.
    """
    reports = []
    for name, rows in files.items():
        refs = {c: target for c, target in REFERENCES.get(name, {}).items() if target[0] in files}
        counted = rows.groupBy(*refs).agg(F.count(F.lit(1)).alias("n")).withColumn("broken", F.lit(False))
        for column, (target, key) in refs.items():
            known = files[target].select(F.col(key).alias(column)).distinct().withColumn("known", F.lit(True))
            counted = counted.join(known, column, "left").withColumn(
                "broken", F.col("broken") | (F.col(column).isNotNull() & F.col("known").isNull())).drop("known")
        reports.append(counted.agg(
            F.lit(f"{name}.txt").alias("file_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("broken"), F.col("n"))), F.lit(0)).alias("broken_rows")))
    return reduce(DataFrame.unionByName, reports)
