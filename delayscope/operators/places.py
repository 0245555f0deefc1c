"""Place-based views: delays and vehicle positions per hour of day and grid cell."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.timefns import utc_hour
from delayscope.operators.reports import ranked

CELL_DEGREES = 0.01


def geo_hour_heatmap(valid_events: DataFrame, stop_coords: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Event-weighted mean delay per (UTC hour, lat cell, lon cell) of the event's stop.

    ``stop_coords`` is (stop_id, lat, lon) with exact decimal coordinates;
    events whose stop has no coordinates drop out.  Cells are
    ``floor(coordinate / cell)`` in exact decimal arithmetic.
    """
    size = F.lit(Decimal(str(cell)))
    joined = valid_events.where(F.col("stop_id").isNotNull()).join(
        stop_coords, "stop_id"
    )
    return joined.groupBy(
        utc_hour(F.col("event_time")).alias("hour_of_day"),
        F.floor(F.col("lat") / size).cast("int").alias("lat_cell"),
        F.floor(F.col("lon") / size).cast("int").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("event_count"), F.avg("delay_seconds").alias("avg_delay_seconds"))


def vehicle_geo_hour_density(vehicles: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Vehicle positions and mean speed per (UTC hour, lat cell, lon cell).

    A speed of 0.0 (the feed left it unset) counts as zero.
    """
    located = vehicles.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("event_time").isNotNull()
    )
    return located.groupBy(
        utc_hour(F.col("event_time")).alias("hour_of_day"),
        F.floor(F.col("latitude") / F.lit(cell)).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") / F.lit(cell)).cast("int").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("positions"), F.avg("speed").alias("avg_speed"))


def stop_delay_ranking(valid_events: DataFrame, min_events: int = 20, k: int = 10) -> DataFrame:
    """The ``k`` stops with the highest mean delay among stops with ``min_events`` events."""
    per_stop = (
        valid_events.where(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(F.count(F.lit(1)).alias("event_count"), F.avg("delay_seconds").alias("avg_delay_seconds"))
        .where(F.col("event_count") >= F.lit(min_events))
    )
    order = [F.desc("avg_delay_seconds"), F.asc("stop_id")]
    return ranked(per_stop.orderBy(*order).limit(k), *order).select(
        "rank", "stop_id", "event_count", "avg_delay_seconds"
    )


def stop_route_delay_matrix(valid_events: DataFrame, min_events: int = 20) -> DataFrame:
    """Mean event delay per (stop, route) pair with at least ``min_events`` events.

    Shows where along a route delay builds up.  Partial aggregation keeps a
    hot route from gathering its events in one task.
    """
    return (
        valid_events.where(F.col("stop_id").isNotNull())
        .groupBy("stop_id", "route_id")
        .agg(F.count(F.lit(1)).alias("event_count"), F.avg("delay_seconds").alias("avg_delay_seconds"))
        .where(F.col("event_count") >= F.lit(min_events))
    )
