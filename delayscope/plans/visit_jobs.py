"""The table of stop visits: Parquet, partitioned by service date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VISIT_COLUMNS = (
    "service_date date, trip_id string, stop_sequence int, stop_id string, route_id string, "
    "scheduled_arrival timestamp, actual_arrival timestamp, delay_seconds int, reports long"
)


def write_visits(visits: DataFrame, location: str) -> None:
    """Replace each service date that ``visits`` hold; other dates stay, so a rerun repeats nothing.

    Rows are brought together by date, and a large date is split over several tasks and files.
    """
    writer = visits.hint("rebalance", "service_date").write.partitionBy("service_date").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(location)


def read_visits(spark: SparkSession, location: str) -> DataFrame:
    """All visits, with ``service_date`` first."""
    return spark.read.schema(VISIT_COLUMNS).parquet(location).select(*[c.split()[0] for c in VISIT_COLUMNS.split(", ")])
