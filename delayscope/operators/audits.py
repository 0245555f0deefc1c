"""Data-quality audits of the topics, the snapshots and the route dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from delayscope.functions.timefns import utc_date
from delayscope.operators.messages import RECORD_KEY
from delayscope.operators.ordered import prior_max, previous_row

BROKER_ORDER = ["msg_timestamp", "kafka_partition", "msg_offset"]


def late_event_audit(parsed: DataFrame, allowance_seconds: int = 30, buckets: int | None = None) -> DataFrame:
    """Per broker day: records, records later than the watermark allowance, worst lateness.

    Records (one per record key) are taken in broker order; a record is late
    when its event time is more than ``allowance_seconds`` behind the largest
    event time of all records before it.  Expects the record key,
    ``msg_timestamp`` and ``event_time``.
    """
    # The range-bucketed rows are materialised once by prior_max, so the topic
    # is parsed once even though the scan has two branches.
    rows = parsed.where(F.col("event_time").isNotNull()).select(*RECORD_KEY, "msg_timestamp", "event_time")
    scanned = prior_max(rows, "event_time", BROKER_ORDER, buckets=buckets)
    behind_us = F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("event_time"))
    late = F.col("prior_max").isNotNull() & (behind_us > F.lit(allowance_seconds * 1_000_000))
    return scanned.groupBy(utc_date(F.col("msg_timestamp")).alias("broker_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(late.cast("long")).alias("late_records"),
        F.max(F.when(late, F.floor(behind_us / F.lit(1_000_000)))).cast("long").alias("max_lateness_seconds"),
    )


def duplicate_message_audit(records: DataFrame) -> DataFrame:
    """Per broker day: landed rows, distinct records, distinct payloads, repeated payloads.

    Payloads are compared through their SHA-256 digest, so the shuffle moves
    32 bytes per record instead of payloads that can be kilobytes long.
    """
    base = records.select(
        utc_date(F.col("msg_timestamp")).alias("broker_date"), *RECORD_KEY,
        F.sha2(F.col("value"), 256).alias("digest"),
    )
    per_record = base.groupBy("broker_date", *RECORD_KEY, "digest").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_record.groupBy("broker_date")
        .agg(
            F.sum("copies").alias("landed_rows"),
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("digest").alias("distinct_payloads"),
            F.count("digest").alias("_with_value"),
        )
        .withColumn("repeated_payload_records", F.col("_with_value") - F.col("distinct_payloads"))
        .drop("_with_value")
    )


def minute_replay_conflicts(parsed_minutes: DataFrame) -> DataFrame:
    """Windows sent more than once, with how many distinct means the replays carry."""
    return (
        parsed_minutes.where(F.col("window_start_ts").isNotNull() & F.col("route_id").isNotNull())
        .groupBy("window_start_ts", "route_id")
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.countDistinct("avg_delay_seconds").alias("distinct_means"),
            F.min("avg_delay_seconds").alias("min_mean"),
            F.max("avg_delay_seconds").alias("max_mean"),
        )
        .where(F.col("message_count") >= 2)
    )


def unmatched_route_ids(parsed_minutes: DataFrame, routes: DataFrame) -> DataFrame:
    """Route ids on the minute topic with no exact match in the routes file.

    Aggregated per route id first, so the anti-join sees one row per id.
    """
    per_route = (
        parsed_minutes.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
        )
    )
    known = routes.select("route_id").distinct()
    return per_route.join(known, "route_id", "left_anti")


def warehouse_quality_report(daily: DataFrame, routes: DataFrame) -> DataFrame:
    """Per date from the first to the last, what is missing, repeated, conflicting, unnamed or unknown.

    A date without rows has 0 in every count.  Equal rows are counted together before
    anything is joined.
    """
    names = ["route_short_name", "route_long_name"]
    nameless = F.coalesce(*names).isNull()
    known = routes.groupBy("route_id").agg(F.max(~nameless).alias("has_name")).withColumn("known", F.lit(True))
    different = daily.groupBy("event_date", "route_id", *names, "avg_delay_seconds").agg(F.count(F.lit(1)).alias("n"))
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0))
    per_route = different.groupBy("event_date", "route_id").agg(
        F.sum("n").alias("rows"), total(F.col("avg_delay_seconds").isNull()).alias("null_means"),
        total(nameless).alias("nameless"), F.sum(F.col("n") - 1).alias("repeated"),
        (F.min("avg_delay_seconds") < F.max("avg_delay_seconds")).alias("conflict"))
    counts = per_route.join(known, "route_id", "left").groupBy("event_date").agg(
        F.sum("rows").alias("row_count"), F.sum("null_means").alias("null_means"),
        total(F.col("known").isNull(), "rows").alias("unknown_routes"), total(F.col("has_name"), "nameless").alias("unnamed_rows"),
        F.sum("repeated").alias("repeated_rows"), F.count_if("conflict").alias("conflicting_routes"))
    span = daily.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).where("first IS NOT NULL")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("event_date"))
    return dates.join(counts, "event_date", "left").fillna(0)


def stale_snapshot_audit(snapshots: DataFrame, buckets: int | None = None) -> DataFrame:
    """Snapshots whose non-empty bytes equal those of the previous snapshot of the same feed.

    Neighbours are found in (fetched_at, snapshot_id) order.  Bytes are equal if their length and
    SHA-256 are, so only those travel.
    """
    s = snapshots.select(
        "snapshot_id", "feed_kind", "fetched_at",
        F.struct(F.length("content").alias("size"), F.sha2(F.col("content"), 256).alias("sha256")).alias("digest"),
    )
    with_prev = previous_row(s, ["feed_kind"], ["fetched_at", "snapshot_id"],
                             ["snapshot_id", "fetched_at", "digest"], buckets=buckets)
    return with_prev.where((F.col("digest.size") > 0) & (F.col("digest") == F.col("prev_digest"))).select(
        "snapshot_id", "feed_kind", "fetched_at",
        F.col("prev_snapshot_id").alias("previous_snapshot_id"),
        (F.col("fetched_at") - F.col("prev_fetched_at")).alias("seconds_since_previous"),
    )
