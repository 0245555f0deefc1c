"""Batch jobs that build and maintain the daily warehouse table.

The warehouse is Parquet partitioned by ``event_date``.  A build replaces the
partitions of its date range and leaves every other date alone: dates with
new rows are replaced by dynamic partition overwrite, and in-range dates that
no longer have rows are cleared with a static ``INSERT OVERWRITE`` of no rows
through a catalog table over the same folder.  Nothing here deletes files by
hand; Spark's commit protocol swaps partitions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.timefns import as_date, default_day_range
from delayscope.operators.delays import daily_enriched
from delayscope.operators.messages import parse_minute_topic
from delayscope.schemas import DAILY, DAILY_COLUMNS
from delayscope.session import shared_folder, use_utc
from delayscope.sources.warehouse import read_warehouse, warehouse_files

WAREHOUSE_DDL = (
    "route_id STRING, route_short_name STRING, route_long_name STRING, avg_delay_seconds DOUBLE, "
    "event_date DATE"
)


def _sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _identifier(name: str) -> str:
    """A quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _plain_path(location: str) -> str:
    return re.sub(r"^file:/+", "/", location).rstrip("/")


def register_warehouse(spark: SparkSession, location: str, database: str = "transit",
                       table: str = "route_delay_daily", properties: dict[str, str] | None = None) -> str:
    """Register the folder as an external partitioned table and recover its partitions.

    Idempotent: the database and table are created only if absent, and
    partition recovery picks up folders written outside the catalog.  A table
    of that name over another folder is registered anew; its files stay.  A
    managed table is left alone and raises an error.
    Returns the qualified table name.
    """
    name = f"{_identifier(database)}.{_identifier(table)}"
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(
            f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items()) + ")"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_identifier(database)}")
    if spark.catalog.tableExists(name):
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if _plain_path(about["Location"]) != _plain_path(location):
            if about["Type"] != "EXTERNAL":
                raise ValueError(f"{name} is a managed table at {about['Location']}")
            spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({WAREHOUSE_DDL}) USING parquet "
        f"PARTITIONED BY (event_date) LOCATION {_sql_string(location)}{props}"
    )
    spark.catalog.recoverPartitions(name)
    return name


def _maintenance_table(spark: SparkSession, location: str) -> str:
    digest = hashlib.sha1(location.encode()).hexdigest()[:16]
    return register_warehouse(spark, location, database="delayscope_maintenance", table=f"daily_{digest}")


def _dates(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days)]


def write_daily(spark: SparkSession, rows: DataFrame, location: str, start: str | dt.date,
                end: str | dt.date, mode: str = "replace") -> None:
    """Write daily rows for ``[start, end)`` into the warehouse folder.

    ``mode="replace"`` (default) makes every in-range date hold exactly the
    new rows: dates with rows are replaced, dates without rows are cleared,
    other dates are untouched, so reruns are idempotent.  ``mode="append"``
    adds files without replacing anything, so a rerun duplicates the day.
    """
    start, end = as_date(start), as_date(end)
    shared_folder(spark)
    # The rows are small (route-days); materialising them once cuts the
    # lineage back to the topic scan and lets the date list below be read
    # without recomputing the aggregation.
    rows = rows.select(*DAILY_COLUMNS).checkpoint(eager=True)
    writer = rows.repartition("event_date").write.partitionBy("event_date")
    if mode == "append":
        writer.mode("append").parquet(location)
        return
    if mode != "replace":
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(location)
    written = {r.event_date for r in rows.select("event_date").distinct().collect()}
    stale = [d for d in _dates(start, end) if d not in written]
    if stale:
        table = _maintenance_table(spark, location)
        existing = {
            r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        for d in stale:
            if d.isoformat() in existing:
                spark.sql(
                    f"INSERT OVERWRITE {table} PARTITION (event_date = DATE'{d.isoformat()}') "
                    "SELECT CAST(NULL AS STRING), CAST(NULL AS STRING), CAST(NULL AS STRING), "
                    "CAST(NULL AS DOUBLE) WHERE false"
                )


def nightly_build(spark: SparkSession, minute_records: DataFrame, routes: DataFrame | None,
                  location: str, start: str | dt.date | None = None, end: str | dt.date | None = None,
                  mode: str = "replace") -> DataFrame:
    """Minute-delay records to daily route means with names, written to the warehouse.

    Scans the whole topic (the payload carries the dates, and windows can be
    sent days late), keeps records whose UTC window date is in
    ``[start, end)`` (default yesterday to today), joins route names when a
    routes table is given, averages per route-day and writes partitions by
    date.  Returns the written dates read back.
    """
    use_utc(spark)
    if start is None or end is None:
        start, end = default_day_range()
    rows = daily_enriched(parse_minute_topic(minute_records), routes, start, end)
    write_daily(spark, rows, location, start, end, mode)
    d = F.col("event_date")
    return read_warehouse(spark, location).where((d >= F.lit(as_date(start))) & (d < F.lit(as_date(end))))


def backfill(spark: SparkSession, minute_records: DataFrame, routes: DataFrame | None, location: str,
             start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rebuild every date of ``[start, end)`` in one pass; returns the whole table."""
    nightly_build(spark, minute_records, routes, location, start, end, mode="replace")
    return read_warehouse(spark, location)


def repair_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Rewrite only the partitions holding identical rows, each distinct row once.

    Rows differing in any column (the same route-day with two means) are all
    kept.  The repaired rows are checkpointed before the overwrite so the
    write never reads the files it replaces; each affected partition is then
    swapped by dynamic partition overwrite.  Returns the table afterwards.
    """
    shared_folder(spark)
    table = read_warehouse(spark, location)
    dup_dates = (
        table.groupBy(*DAILY_COLUMNS).count().where(F.col("count") > 1).select("event_date").distinct()
    )
    dates = [r.event_date for r in dup_dates.collect()]
    if dates:
        repaired = table.where(F.col("event_date").isin(dates)).distinct().checkpoint(eager=True)
        (
            repaired.repartition("event_date").write.partitionBy("event_date")
            .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(location)
        )
    return read_warehouse(spark, location)


def rebuild_late_dates(spark: SparkSession, minute_records: DataFrame, routes: DataFrame | None, location: str,
                       since: str | dt.datetime) -> DataFrame:
    """Rebuild the dates for which minute delays arrived at or after ``since`` (UTC); returns the whole table.

    Each such date is computed from all of its records, also the earlier ones,
    and replaces its partition.  All other partitions stay as they are.
    """
    use_utc(spark)
    parsed = parse_minute_topic(minute_records, dedupe=False, keep=("msg_timestamp",))
    late = parsed.where((F.col("msg_timestamp") >= F.lit(since).cast("timestamp")) & F.col("event_date").isNotNull())
    dates = [r.event_date for r in late.select("event_date").distinct().collect()]
    if dates:
        touched = parse_minute_topic(minute_records).where(F.col("event_date").isin(dates))
        rows = daily_enriched(touched, routes)
        (
            rows.repartition("event_date").write.partitionBy("event_date")
            .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(location)
        )
    return read_warehouse(spark, location)


def compact_warehouse(spark: SparkSession, location: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of each date that has several; returns files before and after, and rows, per date.

    A date of at most ``target_bytes`` ends as one file; a larger one is
    written by several tasks.  Dates with a single file aren't rewritten.
    """
    use_utc(spark)
    shared_folder(spark)
    before = warehouse_files(spark, location).select("event_date", F.col("files").alias("files_before")).checkpoint()
    sizes = (
        spark.read.schema(DAILY).parquet(location)
        .select("event_date", "_metadata.file_path", "_metadata.file_size").distinct()
        .groupBy("event_date").agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))
        .where("files > 1").select("event_date", F.ceil(F.col("bytes") / target_bytes).alias("parts"))
    )
    # A checkpoint, since a write may not read the files that it replaces.
    rows = read_warehouse(spark, location).join(sizes, "event_date").checkpoint()
    if not rows.isEmpty():
        part = F.pmod(F.xxhash64(*DAILY_COLUMNS), F.col("parts"))
        (
            rows.withColumn("part", part).repartition("event_date", "part").select(*DAILY_COLUMNS)
            .write.partitionBy("event_date").mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").parquet(location)
        )
    after = warehouse_files(spark, location)
    return before.join(after, "event_date").select(
        "event_date", "files_before", F.col("files").alias("files_after"), F.col("rows").alias("row_count"))
