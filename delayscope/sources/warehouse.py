"""Reading the date-partitioned daily warehouse table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.schemas import DAILY, DAILY_COLUMNS


def read_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """The warehouse folder read from its root as one five-column table.

    The root is scanned (not leaf files) so ``event_date`` comes from the
    partition folders.  Older partitions written without the route-name
    columns read with NULL names; an empty folder reads as an empty table.
    Filters on ``event_date`` prune partitions.
    """
    return spark.read.schema(DAILY).parquet(location).select(*DAILY_COLUMNS)


def union_daily_frames(*frames: DataFrame) -> DataFrame:
    """Stack daily frames by column name, keeping duplicates; missing columns become NULL."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.select(*[F.col(f.name).cast(f.dataType) if f.name in stacked.columns
                            else F.lit(None).cast(f.dataType).alias(f.name) for f in DAILY.fields])


def warehouse_files(spark: SparkSession, location: str) -> DataFrame:
    """Data files per date partition of the warehouse (the table summary's file count).

    Counted with Spark's own file listing through ``input_file_name``, so it
    works on any file system and never lists files on the driver.
    """
    return (
        read_warehouse(spark, location)
        .select("event_date", F.input_file_name().alias("file"))
        .groupBy("event_date")
        .agg(F.countDistinct("file").alias("files"), F.count(F.lit(1)).alias("rows"))
    )
