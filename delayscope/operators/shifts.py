"""Lasting changes of a route's delay level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def route_delay_shift(daily: DataFrame, min_dates: int = 7) -> DataFrame:
    """Per route, the date that parts its daily means into the two most even stretches.

    Both stretches have ``min_dates`` dates at least.  ``explained`` is the share of the
    daily means' variation that the split removes.  Routes with too few dates, or always the
    same mean, give no row.
    """
    values = daily.where("avg_delay_seconds IS NOT NULL").groupBy("route_id", "event_date").agg(
        F.avg("avg_delay_seconds").alias("value"))
    route = Window.partitionBy("route_id")
    before = route.orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    # Sums are taken of differences from the route's mean, which keeps them small.
    centred = values.withColumn("level", F.avg("value").over(route)).withColumn("off", F.col("value") - F.col("level"))
    sides = centred.select(
        "route_id", "event_date", "level", F.count("off").over(route).alias("n"), F.sum("off").over(route).alias("total"),
        F.sum(F.col("off") * F.col("off")).over(route).alias("variation"),
        (F.max("value").over(route) > F.min("value").over(route)).alias("varies"),
        F.count("off").over(before).alias("n_before"), F.sum("off").over(before).alias("sum_before"))
    left = F.col("sum_before") / F.col("n_before")
    right = (F.col("total") - F.col("sum_before")) / (F.col("n") - F.col("n_before"))
    # What a split removes from the sum of squares.
    gain = F.col("n_before") * (F.col("n") - F.col("n_before")) / F.col("n") * (right - left) * (right - left)
    splits = sides.where(F.col("varies") & (F.col("n_before") >= min_dates) & (F.col("n") - F.col("n_before") >= min_dates)).select(
        "route_id", "event_date", (F.col("level") + left).alias("before_avg"), (F.col("level") + right).alias("after_avg"),
        (right - left).alias("change_seconds"), gain.alias("gain"), F.least(gain / F.col("variation"), F.lit(1.0)).alias("explained"))
    # Gains that differ by rounding alone are tied.
    best = splits.withColumn("most", F.max("gain").over(route)).where(F.col("gain") >= F.col("most") * (1 - 1e-9))
    first = F.min(F.struct(F.col("event_date").alias("shift_date"), "before_avg", "after_avg", "change_seconds", "explained"))
    return best.groupBy("route_id").agg(first.alias("shift")).select("route_id", "shift.*")
