"""Landed tables: feed snapshots and topic dumps stored as Parquet.

A folder holds one ``<name>.parquet`` per table.  Readers project only the
columns the pipeline uses, so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ["kafka_partition", "msg_offset", "msg_timestamp", "value"]
SNAPSHOT_COLUMNS = ["snapshot_id", "feed_kind", "source_path", "fetched_at", "content"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table of ``folder`` by name."""
    return spark.read.parquet(table_path(folder, name))


def read_topic_dump(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """A dumped topic with the record columns: partition, offset, broker time, value."""
    return topic_records(read_landed(spark, folder, topic))


def read_topic_path(spark: SparkSession, path: str) -> DataFrame:
    """A topic dump stored at ``path`` (Parquet with the record columns)."""
    return topic_records(spark.read.parquet(path))


def topic_records(df: DataFrame) -> DataFrame:
    """Normalise a topic dump's record columns and their types."""
    return df.select(
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        F.col("msg_offset").cast("long").alias("msg_offset"),
        F.col("msg_timestamp").cast("timestamp").alias("msg_timestamp"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """A bounded scan of a Kafka topic with the same columns as a topic dump.

    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return kafka_records(reader.load())


def kafka_records(raw: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the record columns used throughout."""
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("value").cast("string").alias("value"),
    )


def read_snapshots(spark: SparkSession, folder: str, name: str = "feed_snapshots") -> DataFrame:
    """Landed feed snapshots with their fetch time and raw bytes."""
    return read_landed(spark, folder, name).select(*SNAPSHOT_COLUMNS)


def read_snapshot_files(spark: SparkSession, landing: str) -> DataFrame:
    """Snapshots landed as ``.pb`` files (``feed-<fetched_at>-<n>.pb`` under ``<kind>/dt=<date>/``).

    ``fetched_at`` comes from the file name; ``snapshot_id`` from the landing
    sequence number ``n``.  An empty file gives a row with empty content.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pb").option(
        "recursiveFileLookup", "true").load(landing)
    return files_to_snapshots(files.unionByName(_empty_files(files), allowMissingColumns=True))


def _empty_files(files: DataFrame) -> DataFrame:
    """``path`` and empty ``content`` of the files that the scan of ``files`` lists but skips, as they hold no bytes."""
    spark = files.sparkSession
    # The listing stays in the JVM, which saves a call for each file.
    names = spark.sparkContext._jvm.org.apache.spark.sql.functions.lit(files._jdf.inputFiles())
    listing = DataFrame(spark.range(1)._jdf.withColumn("names", names), spark).select(F.explode("names").alias("name"))
    # Listed names are URIs, scanned ones plain paths.
    plain = F.url_decode(F.replace(F.col("name"), F.lit("+"), F.lit("%2B")))
    slashes = lambda c: F.regexp_replace(c, "^([^/]*:)/+", "$1/")
    listed = listing.select(slashes(plain).alias("path")).where(F.col("path").endswith(".pb"))
    return listed.join(files.select(slashes(F.col("path")).alias("path")), "path", "left_anti").select(
        "path", F.lit(b"").alias("content"))


def files_to_snapshots(files: DataFrame) -> DataFrame:
    """Turn binaryFile rows into snapshot rows.

    The fetch time is taken from the file name; a file named otherwise gets
    its modification time, so every event of a snapshot shares one stamp.
    """
    name = r"feed-(\d+)-(\d+)\.pb$"
    from_name = F.nullif(F.regexp_extract("path", name, 1), F.lit("")).cast("long")
    return files.select(
        F.nullif(F.regexp_extract("path", name, 2), F.lit("")).cast("long").alias("snapshot_id"),
        F.regexp_extract("path", r"/([^/]+)/dt=[^/]+/[^/]+$", 1).alias("feed_kind"),
        F.col("path").alias("source_path"),
        F.coalesce(from_name, F.unix_seconds("modificationTime")).alias("fetched_at"),
        F.col("content"),
    )
