"""Vehicle positions with the delay in force and the nearest stop, on made-up rows."""

import math
import random

from pyspark.sql import functions as F

from delayscope.operators.vehicles import vehicle_nearest_stop, vehicle_position_delays

EVENT = ("kafka_partition int, msg_offset long, msg_timestamp timestamp, event_type string, trip_id string, "
         "latitude double, longitude double, delay_seconds int, event_time timestamp")


def metres(a, b):
    (p, x), (q, y) = [[math.radians(c) for c in place] for place in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(1, h)))


def test_nearest_stop_anywhere_on_earth(spark):
    rng = random.Random(1)
    town = lambda: (52.5 + rng.uniform(-0.05, 0.05), 13.4 + rng.uniform(-0.05, 0.05))
    stops = [(f"s{k}", *town()) for k in range(200)] + [("west", 10.0, -179.99), ("pole", 89.9, 20.0), ("b", 0.0, 0.0), ("a", 0.0, 0.0)]
    places = [town() for _ in range(100)] + [(0.0, 0.0), (10.0, 179.99), (10.0, 180.0), (10.0, -180.0), (89.9, -160.0),
                                             (-90.0, 5.0), (-40.0, 100.0), (52.5, 13.0), (91.0, 0.0), (None, 1.0)]
    df = spark.createDataFrame([(0, k, *p) for k, p in enumerate(places)], "kafka_partition int, msg_offset long, latitude double, longitude double")
    kinds = [(*s, None if k % 2 else 0) for k, s in enumerate(stops)] + [("station", 52.5, 13.4, 1), ("lost", None, 3.0, 0)]
    table = spark.createDataFrame(kinds, "stop_id string, stop_lat double, stop_lon double, location_type int")
    got = {r.msg_offset: r for r in vehicle_nearest_stop(df, table.union(table)).collect()}
    assert len(got) == len(places)
    for k, place in enumerate(places):
        if place[0] is None or abs(place[0]) > 90:
            assert got[k].stop_id is None and got[k].distance_m is None
        else:
            best = min((round(metres(place, s[1:]), 4), s[0]) for s in stops)
            assert (round(got[k].distance_m, 4), got[k].stop_id) == best
    nothing = vehicle_nearest_stop(df, table.where("false")).agg(F.count("*").alias("n"), F.count("stop_id").alias("found")).first()
    assert tuple(nothing) == (len(places), 0)


def test_delay_in_force(spark):
    rng = random.Random(2)
    rows = []
    for k in range(600):
        second = rng.choice([0, 43200, 43201, 86400, rng.randrange(200000)])
        kind = rng.choice(["trip_update", "vehicle_position", "trip_update", None])
        trip, delay = rng.choice(["a", "b", None]), rng.choice([None, rng.randrange(99)])
        rows.append((k % 3, k, rng.randrange(5), kind, trip, 1.0, 2.0, delay, second if rng.random() < 0.95 else None))
    df = spark.createDataFrame(rows, EVENT.replace("timestamp,", "long,").replace("event_time timestamp", "event_time long")).withColumns(
        {c: F.timestamp_seconds(c) for c in ("msg_timestamp", "event_time")})
    got = {r.msg_offset: (r.delay_seconds, r.delay_age_seconds) for r in vehicle_position_delays(df).collect()}
    expected = {}
    for r in rows:
        if r[3] == "vehicle_position":
            found = [(-o[8], o[2], o[0], o[1], o[7]) for o in rows if o[3] == "trip_update" and o[4] == r[4] and r[4]
                     and None not in (o[7], o[8], r[8]) and 0 <= r[8] - o[8] <= 43200]
            expected[r[1]] = (min(found)[4], r[8] + min(found)[0]) if found else (None, None)
    assert got == expected
