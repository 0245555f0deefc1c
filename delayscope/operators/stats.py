"""Volume and distribution statistics over trip events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.timefns import utc_date, utc_hour

# log2 of the HLL sketch's register count.  At 14 the relative standard
# error of a large group is about 0.8%, so a 5% bound is about six standard
# errors; small groups stay in the sketch's sparse mode, which is exact.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank errors are at most 1/accuracy of
# the group size.  1000 keeps a tenfold margin under a 1% rank tolerance while
# keeping the per-group summaries small when there are many route-days.
QUANTILE_ACCURACY = 1000


def route_day_event_counts(trip_events: DataFrame) -> DataFrame:
    """Per (UTC date, route): events, with and without a delay, distinct trips."""
    return (
        trip_events.groupBy(utc_date(F.col("event_time")).alias("event_date"), "route_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("delay_seconds").alias("with_delay"),
            F.countDistinct("trip_id").alias("distinct_trips"),
        )
        .withColumn("without_delay", F.col("events") - F.col("with_delay"))
        .select("event_date", "route_id", "events", "with_delay", "without_delay", "distinct_trips")
    )


def approx_daily_active_trips(trip_events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct trips per (UTC date, route) with an HLL sketch.

    Uses Spark's DataSketches HLL rather than HyperLogLog++: HyperLogLog++
    allocates its full register array for every group and misestimates tiny
    groups by whole units (one off in seven is 14%), while this sketch keeps
    small groups in an exact sparse form and grows only for large ones.
    Sketches merge map-side, so a hot route never gathers its trip ids in
    one task.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("t"), F.col("trip_id")), lg_k)  # a sketch skips empty text
    return (
        trip_events.where(F.col("trip_id").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("event_date"), "route_id")
        .agg(F.hll_sketch_estimate(sketch).alias("active_trips"))
    )


def daily_trip_sketches(trip_events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (UTC date, route), a summary of the trips seen that can be stored and merged with others later."""
    return (
        trip_events.where(F.col("trip_id").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("event_date"), "route_id")
        .agg(F.hll_sketch_agg(F.concat(F.lit("t"), F.col("trip_id")), lg_k).alias("trips"))
    )


def active_trips_of_period(sketches: DataFrame) -> DataFrame:
    """Approximate distinct trips per route over all dates of ``sketches``, without reading events again."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("trips"))
    return sketches.groupBy("route_id").agg(F.countDistinct("event_date").alias("dates"), merged.alias("active_trips"))


def delay_subtotals(valid_events: DataFrame) -> DataFrame:
    """Events and mean delay by route, ISO weekday and UTC hour, with every subtotal.

    NULL stands for all values of a column.  Events are summed to the finest level first, so only
    those few rows are repeated for the subtotals.
    """
    finest = valid_events.groupBy(
        "route_id", (F.weekday(utc_date(F.col("event_time"))) + 1).alias("iso_weekday"),
        utc_hour(F.col("event_time")).alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("delay_seconds").alias("total"))
    return finest.cube("route_id", "iso_weekday", "hour_of_day").agg(
        F.sum("n").alias("event_count"), (F.sum("total") / F.sum("n")).alias("avg_delay_seconds"))


def reporting_gaps(events: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Times longer than ``gap_minutes`` during which a route that reported before and after was silent.

    Events no farther apart than that form sessions, which combine before the shuffle; gaps lie between them.
    """
    sessions = events.where("route_id IS NOT NULL AND event_time IS NOT NULL").groupBy(
        "route_id", F.session_window("event_time", f"{gap_minutes} minutes").alias("s")).agg(F.max("event_time").alias("last"))
    following = F.lead("s.start").over(Window.partitionBy("route_id").orderBy("s.start"))
    silent = F.unix_seconds("silent_until") - F.unix_seconds("silent_from")
    return sessions.select("route_id", F.col("last").alias("silent_from"), following.alias("silent_until")).where(
        "silent_until IS NOT NULL").withColumn("silent_seconds", silent)


def approx_route_delay_quantiles(valid_events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile delay per (UTC date, route)."""
    q = F.percentile_approx("delay_seconds", [0.5, 0.9], accuracy)
    return (
        valid_events.groupBy(utc_date(F.col("event_time")).alias("event_date"), "route_id")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
        .select("event_date", "route_id", "events",
                F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def route_delay_histogram(valid_events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Events per route per delay bucket ``floor(delay / 60) * 60``."""
    bucket = (F.floor(F.col("delay_seconds") / F.lit(bucket_seconds)) * F.lit(bucket_seconds)).cast("int")
    return valid_events.groupBy("route_id", bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("events")
    )
