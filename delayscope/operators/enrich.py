"""Route-name enrichment.  Spark's size threshold decides whether the names are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def route_names(routes: DataFrame) -> DataFrame:
    """Distinct (route_id, short name, long name) triples; exact repeats count once."""
    return routes.select("route_id", "route_short_name", "route_long_name").distinct()


def attach_route_names(rows: DataFrame, routes: DataFrame | None) -> DataFrame:
    """Left-join route names on exact route_id; one row per distinct name pair.

    Unmatched or NULL route ids keep NULL names.  Without a routes table the
    two name columns are still present, as NULL, so the layout never changes.
    """
    if routes is None:
        return rows.withColumn("route_short_name", F.lit(None).cast("string")).withColumn(
            "route_long_name", F.lit(None).cast("string")
        )
    return rows.join(route_names(routes), on="route_id", how="left")
