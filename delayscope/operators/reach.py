"""Where riders get to by timetable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.timefns import as_date
from delayscope.operators.schedule import service_dates
from delayscope.operators.visits import clock_seconds
from delayscope.session import shared_folder


def busiest_stop(stop_times: DataFrame) -> DataFrame:
    """The ``stop_id`` that most trips call at, the smallest if tied; calls listed twice count once."""
    calls = stop_times.select("trip_id", "stop_sequence", "stop_id").distinct().groupBy("stop_id").count()
    return calls.orderBy(F.desc("count"), "stop_id").limit(1).select("stop_id")


def reachable_stops(trips: DataFrame, stop_times: DataFrame, calendar: DataFrame, start: DataFrame,
                    day: str | dt.date, leave: int = 8 * 3600, within: int = 3600) -> DataFrame:
    """Every stop that riders leaving the ``start`` stops at second ``leave`` of the day reach in time.

    Each round takes the trips that can be boarded where riders are so far, so after n rounds all
    journeys with n trips are known; it ends when no stop is reached sooner.  Only
    calls within the time matter, and each round's arrivals are checkpointed.
    """
    shared_folder(trips.sparkSession)
    running = service_dates(calendar, as_date(day), as_date(day) + dt.timedelta(days=1)).select("service_id")
    arrival, departure = clock_seconds(F.col("arrival_time")), clock_seconds(F.col("departure_time"))
    end = leave + within
    calls = (
        stop_times.select("trip_id", "stop_id", F.col("stop_sequence").try_cast("int").alias("at"),
                          F.coalesce(arrival, departure).alias("arrives"), F.coalesce(departure, arrival).alias("departs"))
        .where(F.col("arrives").between(leave, end) | F.col("departs").between(leave, end)).distinct()
        .join(trips.join(running, "service_id", "left_semi").select("trip_id"), "trip_id", "left_semi")
        .repartition("trip_id").checkpoint())
    reached = start.select("stop_id", F.lit(leave).cast("long").alias("second")).checkpoint()
    known = None
    earlier = Window.partitionBy("trip_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    while True:
        # Riders on board at a call boarded at an earlier one; the soonest of those departures must not be later.
        boarded = F.when(F.col("departs") >= F.col("second"), F.col("departs"))
        rides = calls.join(reached, "stop_id", "left").withColumn("since", F.min(boarded).over(earlier))
        arrivals = rides.where((F.col("since") <= F.col("arrives")) & (F.col("arrives") <= end)).select(
            "stop_id", F.col("arrives").alias("second"))
        reached = reached.unionByName(arrivals).groupBy("stop_id").agg(F.min("second").alias("second")).checkpoint()
        now = reached.agg(F.count("*"), F.sum("second")).first()
        if now == known:
            break
        known = now
    return reached.select("stop_id", (F.col("second") - leave).alias("travel_seconds"))
