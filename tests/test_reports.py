"""The delay chain and the warehouse reports on small hand-made tables."""

import datetime as dt

from delayscope.operators import delays, reports

D = dt.date


def daily(spark, rows):
    return spark.createDataFrame(
        [(r, None, None, m, d) for r, m, d in rows],
        "route_id string, route_short_name string, route_long_name string, avg_delay_seconds double, "
        "event_date date",
    )


def test_means_of_means_and_window_dates(spark):
    t0 = dt.datetime(2024, 1, 1, 23, 58, 0)
    events = spark.createDataFrame(
        [("A", 0, t0), ("A", 0, t0), ("A", 0, t0), ("A", 120, t0 + dt.timedelta(seconds=60)),
         ("A", 30, t0 + dt.timedelta(seconds=120))],
        "route_id string, delay_seconds int, event_time timestamp",
    )
    minutes = delays.minute_route_delays(events)
    got = {r.event_date: r.avg_delay_seconds for r in delays.daily_from_minutes(minutes).collect()}
    assert got == {D(2024, 1, 1): 60.0, D(2024, 1, 2): 30.0}


def test_on_time_rate_counts_null_as_late(spark):
    t = daily(spark, [("a", -300.0, D(2024, 1, 1)), ("b", 60.0, D(2024, 1, 1)), ("c", 60.5, D(2024, 1, 1)),
                      ("d", None, D(2024, 1, 1))])
    assert reports.on_time_rate(t).collect()[0].on_time_rate == 0.5
    by_route = {r.route_id: (r.days, r.on_time_days) for r in reports.on_time_rate_by_route(t).collect()}
    assert by_route == {"a": (1, 1), "b": (1, 1), "c": (1, 0), "d": (1, 0)}


def test_look_back_is_inclusive_and_open_ended(spark):
    t = daily(spark, [("a", 1.0, D(2024, 1, 22)), ("a", 2.0, D(2024, 1, 23)), ("a", 3.0, D(2024, 1, 31))])
    kept = {r.event_date for r in reports.recent_route_delays(t, "2024-01-30", 7).collect()}
    assert kept == {D(2024, 1, 23), D(2024, 1, 31)}


def test_top_routes_tie_break(spark):
    t = daily(spark, [(r, 10.0, D(2024, 1, 20)) for r in ["f", "e", "d", "c", "b", "a"]] + [("z", None, D(2024, 1, 20))])
    top = reports.top_delayed_routes(t, "2024-01-30", 30, 5).collect()
    assert [(r.rank, r.route_id) for r in top] == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]


def test_worst_route_and_previews(spark):
    t = daily(spark, [("b", 5.0, D(2024, 1, 1)), ("a", 5.0, D(2024, 1, 1)), ("c", None, D(2024, 1, 1)),
                      ("a", 1.0, D(2024, 1, 2)), ("a", 1.0, D(2024, 1, 2))])
    worst = {r.event_date: (r.route_id, r.avg_delay_seconds) for r in reports.worst_route_per_day(t).collect()}
    assert worst == {D(2024, 1, 1): ("a", 5.0), D(2024, 1, 2): ("a", 1.0)}
    assert [r.route_id for r in reports.head_preview(t, 2).collect()] == ["a", "b"]
    assert [(r.route_id, r.event_date) for r in reports.tail_preview(t, 2).collect()] == [("a", D(2024, 1, 2))] * 2
    summary = reports.table_summary(t).collect()[0]
    assert (summary.row_count, summary.column_count, summary.partition_count) == (5, 5, 2)


def test_period_comparison(spark):
    t = daily(spark, [("a", 10.0, D(2024, 1, 30)), ("a", 4.0, D(2024, 1, 23)), ("b", 1.0, D(2024, 1, 17))])
    got = {r.route_id: (r.recent_avg, r.previous_avg, r.change) for r in
           reports.route_period_comparison(t, "2024-01-30", 7).collect()}
    assert got == {"a": (10.0, 4.0, 6.0), "b": (None, 1.0, None)}
