"""The approximate statistics stay within their stated error against exact answers."""

import bisect
from collections import defaultdict

import pytest

from delayscope.operators import stats
from delayscope.plans import landed_queries
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(request):
    path = data_dir() / request.param
    if not (path / "update_messages.parquet").exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def test_active_trips_within_five_percent(spark, folder):
    exact = {(r.event_date, r.route_id): r.distinct_trips
             for r in landed_queries.route_day_event_counts(spark, folder).collect()}
    approx = {(r.event_date, r.route_id): r.active_trips
              for r in landed_queries.approx_daily_active_trips(spark, folder).collect()}
    groups_with_trips = {k for k, v in exact.items() if v > 0}
    assert set(approx) == groups_with_trips
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in approx)


def test_trips_of_a_period_within_five_percent(spark, folder):
    seen = defaultdict(set)
    for r in landed_queries.parse_update_messages(spark, folder).where(
            "event_type = 'trip_update' AND trip_id IS NOT NULL AND event_time >= DATE'2025-02-23'").collect():
        seen[r.route_id].add(r.trip_id)
    approx = {r.route_id: r.active_trips for r in landed_queries.period_active_trips(spark, folder).collect()}
    assert set(approx) == set(seen)
    assert all(abs(approx[k] - len(seen[k])) <= max(0.5, 0.05 * len(seen[k])) for k in approx)


def test_quantiles_within_rank_bound(spark, folder):
    delays = defaultdict(list)
    for r in landed_queries.valid_delay_events(spark, folder).collect():
        delays[(r.event_time.date(), r.route_id)].append(r.delay_seconds)
    rows = landed_queries.approx_route_delay_quantiles(spark, folder).collect()
    assert len(rows) == len(delays)
    for r in rows:
        values = sorted(delays[(r.event_date, r.route_id)])
        n = len(values)
        assert r.events == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_pos = next(i for i, v in enumerate(values) if (i + 1) >= q * n)
            assert got in values
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got) - 1
            assert min(abs(lo - exact_pos), abs(hi - exact_pos)) <= 0.01 * n or lo <= exact_pos <= hi


def test_an_empty_trip_id_counts(spark):
    events = spark.createDataFrame([("A", "")], "route_id string, trip_id string").selectExpr(
        "*", "timestamp'2024-01-01 00:00:00' AS event_time")
    assert stats.approx_daily_active_trips(events).first().active_trips == 1
