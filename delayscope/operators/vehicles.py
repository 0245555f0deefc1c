"""What vehicle positions don't say themselves: the delay in force, and the nearest stop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.operators.audits import BROKER_ORDER
from delayscope.operators.messages import RECORD_KEY
from delayscope.session import shared_folder

EARTH_METRES = 6_371_000.0


def vehicle_position_delays(parsed: DataFrame, max_age_seconds: int = 12 * 3600) -> DataFrame:
    """Each vehicle position with the latest delay that its trip reported by then, if not too old.

    Of several reports at one moment the first in broker order counts, as a poll lists the next stop
    first.  ``parsed`` holds each record once, with ``msg_timestamp``.

    Reports and positions are merged in the order of time, in spans as long as a report is valid.
    The last report of a span is passed on to the next, so no window holds a trip's whole history.
    """
    span = F.floor(F.unix_seconds("event_time") / max_age_seconds)
    usable = F.col("trip_id").isNotNull() & F.col("event_time").isNotNull()
    keys = [*RECORD_KEY, "trip_id", "event_time", "latitude", "longitude"]
    positions = parsed.where("event_type = 'vehicle_position'").select(*keys)

    # The greatest of these is the latest report, and the first in broker order among equals.
    newest = F.struct("event_time", (-F.unix_micros("msg_timestamp")).alias("a"), (-F.col("kafka_partition")).alias("b"),
                      (-F.col("msg_offset")).alias("c"), "delay_seconds")
    reports = parsed.where("event_type = 'trip_update' AND delay_seconds IS NOT NULL").where(usable).select(
        "trip_id", "event_time", span.alias("span"), newest.alias("report"))
    reports = reports.groupBy("trip_id", "span", "event_time").agg(F.max("report").alias("report"))
    passed_on = reports.groupBy("trip_id", (F.col("span") + 1).alias("span")).agg(F.max("report").alias("report")).select(
        "trip_id", "span", F.col("report.event_time").alias("event_time"), "report")
    merged = positions.where(usable).withColumn("span", span).unionByName(
        reports.unionByName(passed_on), allowMissingColumns=True)
    # A position has no report of its own and comes after those of the same moment.
    order = Window.partitionBy("trip_id", "span").orderBy("event_time", F.col("report").isNull())
    last = F.last("report", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    age = F.unix_seconds("event_time") - F.unix_seconds("last.event_time")
    found = merged.withColumn("last", last).where("report IS NULL").select(
        *keys, F.when(age <= max_age_seconds, F.col("last.delay_seconds")).alias("delay_seconds"),
        F.when(age <= max_age_seconds, age).alias("delay_age_seconds"))
    return found.unionByName(positions.where(~usable), allowMissingColumns=True)


def _metres(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(size: float, *shift: Column) -> Column:
    """The cube of edge ``size`` that a place lies in, with the earth's radius as the unit.

    Cubes in space have no seam at the date line and don't narrow towards the poles.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(*[(F.floor(a / size) + s).alias(n) for a, s, n in zip(axes, shift or [F.lit(0)] * 3, "xyz")])


def nearest_stops(places: DataFrame, stops: DataFrame, first_metres: float = 1000.0) -> DataFrame:
    """``latitude``, ``longitude``, ``stop_id`` and ``distance_m`` of the stop nearest to each distinct place.

    Stops are looked for in a place's cube and the 26 around it.  A hit no farther than the cube's
    edge is the nearest; what has none yet is looked up again in cubes eight times
    as large.  Nearly all places of a transit network are settled in the first round.
    """
    shared_folder(places.sparkSession)
    open_places, size, settled = places.distinct(), first_metres / EARTH_METRES, []
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    around = stops
    for name in ("dx", "dy", "dz"):
        around = around.withColumn(name, F.explode(steps))
    while True:
        near = around.select("stop_id", F.col("latitude").alias("stop_lat"), F.col("longitude").alias("stop_lon"),
                             _cell(size, F.col("dx"), F.col("dy"), F.col("dz")).alias("cell"))
        distance = _metres(F.col("latitude"), F.col("longitude"), F.col("stop_lat"), F.col("stop_lon"))
        best = open_places.select("latitude", "longitude", _cell(size).alias("cell")).join(near, "cell", "left").groupBy(
            "latitude", "longitude").agg(F.min(F.when(F.col("stop_id").isNotNull(), F.struct(
                distance.alias("distance_m"), "stop_id"))).alias("best"))
        if size > 2:  # such cubes hold the whole earth
            settled.append(best)
            break
        best = best.checkpoint()
        # The straight line to a hit, not the way along the surface, must fit into a cube.
        within = 2 * F.sin(F.col("best.distance_m") / (2 * EARTH_METRES)) < size * (1 - 1e-9)
        settled.append(best.where(within))
        open_places = best.where(~F.coalesce(within, F.lit(False))).select("latitude", "longitude")
        if open_places.isEmpty():
            break
        size *= 8
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found.select("latitude", "longitude", "best.stop_id", "best.distance_m")


def vehicle_nearest_stop(vehicles: DataFrame, typed_stops: DataFrame) -> DataFrame:
    """The nearest stop of each vehicle position and its distance; NULL where the position has no valid place.

    Stations are no candidates.  A stop listed at several places counts at each; of equally near
    stops the smallest id wins.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    # 180 degrees west and east are the same meridian, and so are 0.0 and -0.0.
    lon = (F.when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude")) + 0.0).alias("longitude")
    lat = (F.col("latitude") + 0.0).alias("latitude")
    stops = typed_stops.where("coalesce(location_type, 0) = 0").select(
        "stop_id", F.col("stop_lat").alias("latitude"), F.col("stop_lon").alias("longitude")).where(valid).select(
        "stop_id", lat, lon).distinct()
    placed = vehicles.where(valid).select(*RECORD_KEY, lat, lon)
    found = placed.join(nearest_stops(placed.select("latitude", "longitude"), stops), ["latitude", "longitude"])
    return found.select(*RECORD_KEY, "stop_id", "distance_m").unionByName(
        vehicles.where(~F.coalesce(valid, F.lit(False))).select(*RECORD_KEY), allowMissingColumns=True)
