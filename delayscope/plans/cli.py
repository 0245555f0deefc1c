"""Command line for the jobs, meant for ``spark-submit``.

    spark-submit --py-files delayscope.zip delayscope/plans/cli.py nightly \
        --minute-topic kafka://broker:9092/delays --routes /gtfs/routes.txt \
        --warehouse /warehouse/route_delay_daily
    python -m delayscope.plans.cli ingest --snapshots /landing --landed-files \
        --events /topics/trip_updates --quarantine /quarantine/snapshots

Topics are ``kafka://host:port/topic`` or a Parquet dump with the record
columns (kafka_partition, msg_offset, msg_timestamp, value).  Dates default
to yesterday..today in UTC.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from delayscope.session import build_session


def _topic(spark: SparkSession, source: str) -> DataFrame:
    from delayscope.sources import landed

    if source.startswith("kafka://"):
        servers, topic = source[len("kafka://"):].split("/", 1)
        return landed.read_kafka_topic(spark, servers, topic)
    return landed.read_topic_path(spark, source)


def _routes(spark: SparkSession, path: str | None):
    from delayscope.sources.static import load_routes

    return load_routes(spark, path) if path else None


def run_nightly(spark: SparkSession, args) -> None:
    from delayscope.plans import warehouse_jobs

    minutes = _topic(spark, args.minute_topic)
    if args.command == "backfill":
        warehouse_jobs.backfill(spark, minutes, _routes(spark, args.routes), args.warehouse, args.start, args.end)
    else:
        warehouse_jobs.nightly_build(spark, minutes, _routes(spark, args.routes), args.warehouse, args.start,
                                     args.end, mode=args.mode)


def run_ingest(spark: SparkSession, args) -> None:
    from delayscope.plans import ingest_jobs
    from delayscope.sources import landed

    if args.landed_files:
        snapshots = landed.read_snapshot_files(spark, args.snapshots)
    else:
        snapshots = spark.read.parquet(args.snapshots).select(*landed.SNAPSHOT_COLUMNS)
    ingest_jobs.ingest_snapshots(spark, snapshots, args.events, args.quarantine, args.feed_type, args.keep_zero)


def run_live(spark: SparkSession, args) -> None:
    from delayscope.streaming.live_delays import start_live_minute_delays
    from delayscope.streaming.sources import record_stream

    query = start_live_minute_delays(record_stream(spark, args.source), args.sink, args.checkpoint,
                                     available_now=args.available_now, processing_time=args.trigger)
    query.awaitTermination()


def run_register(spark: SparkSession, args) -> None:
    from delayscope.plans import warehouse_jobs

    warehouse_jobs.register_warehouse(spark, args.warehouse, args.database, args.table)


def run_repair(spark: SparkSession, args) -> None:
    from delayscope.plans import warehouse_jobs

    warehouse_jobs.repair_duplicates(spark, args.warehouse)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="delayscope")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("nightly", "backfill"):
        s = sub.add_parser(name, help="minute delays to the daily warehouse")
        s.add_argument("--minute-topic", required=True)
        s.add_argument("--routes", help="routes.txt; absent file gives NULL names")
        s.add_argument("--warehouse", required=True)
        s.add_argument("--start", required=name == "backfill")
        s.add_argument("--end", required=name == "backfill")
        s.add_argument("--mode", choices=["replace", "append"], default="replace")
        s.set_defaults(run=run_nightly)
    s = sub.add_parser("ingest", help="feed snapshots to JSON event messages")
    s.add_argument("--snapshots", required=True)
    s.add_argument("--landed-files", action="store_true", help="snapshots are .pb files, not a Parquet table")
    s.add_argument("--feed-type", choices=["trip_updates", "vehicle_positions"], default="trip_updates")
    s.add_argument("--keep-zero", action="store_true")
    s.add_argument("--events", required=True, help="folder or kafka://host:port/topic")
    s.add_argument("--quarantine", required=True)
    s.set_defaults(run=run_ingest)
    s = sub.add_parser("live", help="streaming minute delays")
    s.add_argument("--source", required=True)
    s.add_argument("--sink", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger", default="30 seconds")
    s.add_argument("--available-now", action="store_true")
    s.set_defaults(run=run_live)
    s = sub.add_parser("register", help="register the warehouse folder in the catalog")
    s.add_argument("--warehouse", required=True)
    s.add_argument("--database", default="transit")
    s.add_argument("--table", default="route_delay_daily")
    s.set_defaults(run=run_register)
    s = sub.add_parser("repair", help="rewrite partitions holding identical rows")
    s.add_argument("--warehouse", required=True)
    s.set_defaults(run=run_repair)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"delayscope-{args.command}")
    args.run(spark, args)


if __name__ == "__main__":
    main()
