"""Stop visits, missed changes, delay shifts and forecasts on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from delayscope.operators.forecast import delay_forecast
from delayscope.operators.shifts import route_delay_shift
from delayscope.operators.visits import missed_connections
from delayscope.plans import landed_queries
from delayscope.plans.visit_jobs import read_visits, write_visits
from tests.conftest import data_dir


def test_rerun_replaces_a_service_date(spark, tmp_folder):
    visits = landed_queries.stop_visit_history(spark, str(data_dir() / "sf0.001"))
    write_visits(visits, tmp_folder + "/visits")
    day = visits.agg(F.min("service_date")).first()[0]
    write_visits(visits.where(F.col("service_date") == day).limit(1), tmp_folder + "/visits")
    kept = read_visits(spark, tmp_folder + "/visits")
    assert kept.where(F.col("service_date") == day).count() == 1
    assert kept.where(F.col("service_date") != day).count() == visits.where(F.col("service_date") != day).count()


def test_common_delay_misses_nothing_more(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 2, 3, 23, 50)
    rows = [(rng.choice("xy"), rng.choice(["1", "2", "3", None]), start + dt.timedelta(seconds=60 * rng.randrange(30)),
             rng.randrange(900)) for _ in range(300)]
    planned = spark.createDataFrame(rows, "stop_id string, route_id string, scheduled_arrival timestamp, delay int")

    def missed(extra):
        actual = F.timestamp_seconds(F.unix_seconds("scheduled_arrival") + F.col("delay") + extra)
        return {tuple(r) for r in missed_connections(planned.withColumn("actual_arrival", actual)).collect()}

    expected = {}
    for s, r, at, late in rows:
        for s2, r2, at2, late2 in rows:
            if s == s2 and r and r2 and r != r2 and 0 < (at2 - at).total_seconds() <= 600:
                n, gone = expected.get((s, r, r2), (0, 0))
                expected[s, r, r2] = n + 1, gone + (at + dt.timedelta(seconds=late) > at2 + dt.timedelta(seconds=late2))
    assert missed(0) == missed(5000) == {(*k, n, gone, gone / n) for k, (n, gone) in expected.items()}


def test_shift_is_the_earliest_of_equal_splits(spark):
    day = lambda k: dt.date(2025, 2, 1) + dt.timedelta(days=k)
    rows = [("step", day(k), 10.0 if k < 9 else 70.0) for k in range(20)]
    rows += [("even", day(k), 5.5) for k in range(20)] + [("short", day(k), float(k)) for k in range(13)]
    rows += [("tied", day(k), [0.1, 0.4, 0.1][(k >= 8) + (k >= 16)]) for k in range(24)] + [("step", day(3), None)]
    for constant in (0.0, 1234.5):
        daily = spark.createDataFrame([(r, d, v if v is None else v + constant) for r, d, v in rows],
                                      "route_id string, event_date date, avg_delay_seconds double")
        got = {r.route_id: r for r in route_delay_shift(daily).collect()}
        assert set(got) == {"step", "tied"} and got["tied"].shift_date == day(8)
        assert got["step"].shift_date == day(9) and abs(got["step"].change_seconds - 60) < 1e-6 and got["step"].explained > 0.999999


def test_forecast_learns_from_the_past_alone(spark):
    rng = random.Random(4)
    level = {"1": 30, "2": 200, None: 90}
    kind = "kafka_partition int, msg_offset long, route_id string, trip_id string, stop_id string, delay_seconds int, event_time timestamp"
    event = lambda k, r: (0, k, r, f"t{k % 50}", rng.choice(["s", None]), level[r] + rng.randrange(-9, 9), dt.datetime(2025, 2, 3, k % 24))
    past = spark.createDataFrame([event(k, rng.choice(["1", "2"])) for k in range(4000)], kind)
    later = spark.createDataFrame([event(k, r) for k, r in enumerate(["1", "2", None] * 20)], kind)
    known = {r.msg_offset: r.predicted_delay_seconds for r in delay_forecast(past, later).collect()}
    for k, r in enumerate(["1", "2", None] * 20):
        assert abs(known[k] - {"1": 30, "2": 200, None: 115}[r]) < 20
    changed = delay_forecast(past, later.withColumn("delay_seconds", F.lit(9999))).collect()
    assert all(abs(r.predicted_delay_seconds - known[r.msg_offset]) < 1e-6 for r in changed)
    assert delay_forecast(past.where("false"), later).count() == 0


def test_forecast_reads_each_past_event_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            read.add(1)
            yield row

    kind = "kafka_partition int, msg_offset long, route_id string, trip_id string, stop_id string, delay_seconds int, event_time timestamp"
    events = spark.createDataFrame([(0, k, "1", f"t{k % 5}", "s", k % 60, dt.datetime(2025, 2, 3, k % 24)) for k in range(300)], kind)
    past = spark.createDataFrame(events.rdd.mapPartitions(counted), kind)
    assert delay_forecast(past, events).count() == 300 and read.value == 300
