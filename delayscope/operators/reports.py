"""Reports over the daily warehouse table.

Each takes the table as stored (repeated rows and one row per route name
pair count as the warehouse holds them) and returns a DataFrame.  Look-backs
are inclusive and open-ended: ``as_of - n`` days onward, future dates kept.
Ties are broken by ``route_id`` so results are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.timefns import as_date
from delayscope.operators.delays import network_trend_from_daily, on_time_rate_from_daily
from delayscope.schemas import DAILY_COLUMNS


def _since(daily: DataFrame, as_of: str | dt.date, days: int) -> DataFrame:
    return daily.where(F.col("event_date") >= F.lit(as_date(as_of) - dt.timedelta(days=days)))


def ranked(df: DataFrame, *order) -> DataFrame:
    """Number rows 1..n in the given order; meant for already-limited results."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_route_delays(daily: DataFrame, as_of: str | dt.date, days: int = 7) -> DataFrame:
    """Route-days of the look-back: newest date first, worst route first."""
    return _since(daily, as_of, days).select("event_date", "route_id", "avg_delay_seconds").orderBy(
        F.desc("event_date"), F.desc_nulls_last("avg_delay_seconds"), F.asc_nulls_last("route_id")
    )


def period_route_delay(daily: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Mean of daily means per route over the look-back, named ``avg_delay_30d``."""
    return _since(daily, as_of, days).groupBy("route_id").agg(
        F.avg("avg_delay_seconds").alias("avg_delay_30d")
    )


def top_delayed_routes(daily: DataFrame, as_of: str | dt.date, days: int = 30, k: int = 5) -> DataFrame:
    """The ``k`` routes with the highest period mean, NULLs last, ties by route_id."""
    order = [F.desc_nulls_last("avg_delay_30d"), F.asc_nulls_last("route_id")]
    top = period_route_delay(daily, as_of, days).orderBy(*order).limit(k)
    return ranked(top, *order).select("rank", "route_id", "avg_delay_30d")


def on_time_rate(daily: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Per date, the share of route-days with a mean of at most ``threshold``."""
    return on_time_rate_from_daily(daily, threshold)


def on_time_rate_by_route(daily: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Per route, days counted, days on time and their ratio."""
    on_time = F.when(F.col("avg_delay_seconds") <= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
    return (
        daily.groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("days"), F.sum(on_time).cast("long").alias("on_time_days"))
        .withColumn("on_time_rate", F.col("on_time_days") / F.col("days"))
    )


def network_trend(daily: DataFrame) -> DataFrame:
    """Mean of the route daily means per date, in date order."""
    return network_trend_from_daily(daily)


def worst_route_per_day(daily: DataFrame) -> DataFrame:
    """Per date, the route with the highest mean (ties to the lowest route_id).

    One aggregation with a struct minimum, no per-date sort: the smallest
    (-mean, route_id) is the highest mean with the smallest id.
    """
    best = F.min(F.struct((-F.col("avg_delay_seconds")).alias("neg"), F.col("route_id").alias("route_id")))
    return (
        daily.where(F.col("avg_delay_seconds").isNotNull())
        .groupBy("event_date")
        .agg(best.alias("b"))
        .select("event_date", F.col("b.route_id").alias("route_id"), (-F.col("b.neg")).alias("avg_delay_seconds"))
    )


def route_period_comparison(daily: DataFrame, as_of: str | dt.date, days: int = 7) -> DataFrame:
    """Per route, mean of the last ``days`` days against the ``days`` before."""
    end = as_date(as_of)
    recent_from = end - dt.timedelta(days=days - 1)
    previous_from = end - dt.timedelta(days=2 * days - 1)
    d = F.col("event_date")
    in_recent = (d >= F.lit(recent_from)) & (d <= F.lit(end))
    in_previous = (d >= F.lit(previous_from)) & (d < F.lit(recent_from))
    return (
        daily.where(in_recent | in_previous)
        .groupBy("route_id")
        .agg(
            F.avg(F.when(in_recent, F.col("avg_delay_seconds"))).alias("recent_avg"),
            F.avg(F.when(in_previous, F.col("avg_delay_seconds"))).alias("previous_avg"),
        )
        .withColumn("change", F.col("recent_avg") - F.col("previous_avg"))
    )


def table_summary(daily: DataFrame) -> DataFrame:
    """Row count, column count and number of date partitions."""
    return daily.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(daily.columns)).cast("int").alias("column_count"),
        F.countDistinct("event_date").alias("partition_count"),
    )


_PREVIEW_ORDER = ["event_date", "route_id", "route_short_name", "route_long_name", "avg_delay_seconds"]


def head_preview(daily: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in (date, route, names, mean) order, NULLs first."""
    return daily.orderBy(*[F.asc_nulls_first(c) for c in _PREVIEW_ORDER]).limit(n).select(*DAILY_COLUMNS)


def tail_preview(daily: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` rows of the same order, returned in ascending order."""
    last = daily.orderBy(*[F.desc_nulls_last(c) for c in _PREVIEW_ORDER]).limit(n)
    return last.orderBy(*[F.asc_nulls_first(c) for c in _PREVIEW_ORDER]).select(*DAILY_COLUMNS)


def chronological_listing(daily: DataFrame) -> DataFrame:
    """The whole table in date and route order, NULLs last."""
    return daily.select(*DAILY_COLUMNS).orderBy(F.asc_nulls_last("event_date"), F.asc_nulls_last("route_id"))


def route_delay_variability(daily: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Per route over the look-back: how much its daily means swing, not just their level.

    ``stddev_daily`` is the sample standard deviation of the daily means (NULL
    with fewer than two values); ``spread`` is the largest minus the smallest.
    """
    return (
        _since(daily, as_of, days)
        .where(F.col("avg_delay_seconds").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("avg_delay_seconds").alias("mean_daily"),
            F.stddev_samp("avg_delay_seconds").alias("stddev_daily"),
            F.min("avg_delay_seconds").alias("min_daily"),
            F.max("avg_delay_seconds").alias("max_daily"),
        )
        .withColumn("spread", F.col("max_daily") - F.col("min_daily"))
    )


def route_weekday_profile(daily: DataFrame) -> DataFrame:
    """Mean of daily means per route and ISO day of week (1 = Monday .. 7 = Sunday)."""
    iso_weekday = (F.pmod(F.dayofweek("event_date") + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")
    return (
        daily.groupBy("route_id", iso_weekday.alias("iso_weekday"))
        .agg(F.count(F.lit(1)).alias("days"), F.avg("avg_delay_seconds").alias("avg_delay_seconds"))
    )


def route_delay_trend(daily: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Per route over the look-back: least-squares slope of daily mean delay per day.

    ``slope_seconds_per_day`` > 0 means the route is getting later; ``r2`` says
    how well a straight line fits.  Routes need two distinct days for a slope.
    """
    start = as_date(as_of) - dt.timedelta(days=days)
    x = F.datediff(F.col("event_date"), F.lit(start)).cast("double")
    y = F.col("avg_delay_seconds")
    return (
        _since(daily, as_of, days)
        .where(y.isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.regr_slope(y, x).alias("slope_seconds_per_day"),
            F.regr_r2(y, x).alias("r2"),
        )
    )
