"""The delay chain: events -> minute means -> daily (and hourly) means.

Every level is a plain, unweighted mean of the level below ("means of
means"): a minute with one event weighs as much as a minute with fifty.  The
layers are kept on purpose, because the answers are defined by them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.timefns import as_date, utc_date, utc_hour
from delayscope.operators.enrich import attach_route_names
from delayscope.schemas import DAILY_COLUMNS

WINDOW = "1 minute"


def minute_route_delays(valid_events: DataFrame, window: str = WINDOW) -> DataFrame:
    """Mean delay per route per epoch-aligned event-time window ``[start, end)``.

    Batch has no watermark, so late events count.  Empty windows give no row.
    """
    return (
        valid_events.groupBy(F.window("event_time", window).alias("w"), "route_id")
        .agg(F.avg(F.col("delay_seconds").cast("double")).alias("avg_delay_seconds"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "route_id",
            "avg_delay_seconds",
        )
    )


def daily_from_minutes(minutes: DataFrame) -> DataFrame:
    """Mean of a day's minute means per route, the day being the UTC date of the window start."""
    return (
        minutes.groupBy(utc_date(F.col("window_start")).alias("event_date"), "route_id")
        .agg(F.avg("avg_delay_seconds").alias("avg_delay_seconds"))
    )


def daily_route_means(parsed_minutes: DataFrame) -> DataFrame:
    """Daily mean per route from minute-delay records, every dated record counting.

    Replays count, NULL means are ignored, a NULL route forms its own group.
    """
    return (
        parsed_minutes.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "route_id")
        .agg(F.avg("avg_delay_seconds").alias("avg_delay_seconds"))
    )


def in_date_range(parsed_minutes: DataFrame, start: str | dt.date | None,
                  end: str | dt.date | None) -> DataFrame:
    """Keep records whose event_date lies in ``[start, end)``; NULL dates drop out."""
    cond = F.col("event_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("event_date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("event_date") < F.lit(as_date(end)))
    return parsed_minutes.where(cond)


def daily_enriched(parsed_minutes: DataFrame, routes: DataFrame | None,
                   start: str | dt.date | None = None, end: str | dt.date | None = None) -> DataFrame:
    """The nightly build's rows: daily mean per route with route names, five columns.

    The mean is taken per (date, route) before the join: a route with several
    name pairs fans out to one row per pair with the same mean, which is what
    joining first and averaging the fanned-out records would give, but the join
    then sees one row per route-day instead of every record.
    """
    daily = daily_route_means(in_date_range(parsed_minutes, start, end))
    return attach_route_names(daily, routes).select(*DAILY_COLUMNS)


def hourly_route_means(parsed_minutes: DataFrame) -> DataFrame:
    """Mean of minute means per (UTC date, UTC hour, route)."""
    return (
        parsed_minutes.where(F.col("window_start_ts").isNotNull())
        .groupBy(
            F.col("event_date"),
            utc_hour(F.col("window_start_ts")).alias("hour_of_day"),
            "route_id",
        )
        .agg(F.avg("avg_delay_seconds").alias("delay_seconds"))
    )


def route_hour_heatmap(hourly: DataFrame, as_of: str | dt.date, days: int = 7) -> DataFrame:
    """Route-by-hour mean of hourly values over an inclusive, open-ended look-back."""
    start = as_date(as_of) - dt.timedelta(days=days)
    return (
        hourly.where(F.col("event_date") >= F.lit(start))
        .groupBy("route_id", "hour_of_day")
        .agg(F.avg("delay_seconds").alias("avg_delay"))
        .orderBy(F.asc_nulls_last("route_id"), "hour_of_day")
    )


def network_hour_profile(parsed_minutes: DataFrame) -> DataFrame:
    """Network mean of minute means by UTC hour of day, with the record count."""
    return (
        parsed_minutes.where(F.col("window_start_ts").isNotNull())
        .groupBy(utc_hour(F.col("window_start_ts")).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("minute_records"), F.avg("avg_delay_seconds").alias("avg_delay_seconds"))
    )


def network_trend_from_daily(daily: DataFrame) -> DataFrame:
    """Mean of route daily means per date, in date order."""
    return (
        daily.groupBy("event_date")
        .agg(F.avg("avg_delay_seconds").alias("avg_delay_seconds"))
        .orderBy("event_date")
    )


def on_time_rate_from_daily(daily: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Share of route-days per date whose mean is at most ``threshold``; NULL is late."""
    on_time = F.when(F.col("avg_delay_seconds") <= F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
    return daily.groupBy("event_date").agg(F.avg(on_time).alias("on_time_rate")).orderBy("event_date")


def delay_spells(parsed_minutes: DataFrame, threshold: float = 60.0, max_gap_minutes: int = 30) -> DataFrame:
    """Runs of minutes in which a route's mean delay stayed above ``threshold`` seconds.

    An on-time minute, or a gap of more than ``max_gap_minutes`` between two
    window starts, ends a spell.  Records are averaged per route and minute
    first, so a route's window holds one narrow row per minute of history.
    """
    minutes = (
        parsed_minutes.where("window_start_ts IS NOT NULL AND route_id IS NOT NULL AND avg_delay_seconds IS NOT NULL")
        .groupBy("route_id", "window_start_ts").agg(F.avg("avg_delay_seconds").alias("delay"))
    )
    order = Window.partitionBy("route_id").orderBy("window_start_ts")
    start, late = F.col("window_start_ts"), F.col("delay") > threshold
    goes_on = F.lag(late).over(order) & (
        start <= F.lag(start).over(order) + F.make_dt_interval(mins=F.lit(max_gap_minutes)))
    return (
        minutes.withColumn("opens", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("spell", F.sum("opens").over(order)).where(late)
        .groupBy("route_id", "spell")
        .agg(F.min(start).alias("spell_start"),
             (F.max(start) + F.expr("INTERVAL 1 MINUTE")).alias("spell_end"),
             F.count(F.lit(1)).alias("late_minutes"), F.avg("delay").alias("avg_delay_seconds"),
             F.max("delay").alias("max_delay_seconds"))
        .drop("spell")
    )
