"""Order-dependent scans done without funnelling a whole stream into one task.

"The largest value among all earlier records" and "the record just before"
are defined over one global order.  A single unpartitioned window would put
every row in one task.  Instead rows are cut into consecutive buckets of the
order by range partitioning on the full order key: Spark samples the key to
place the bucket bounds, so buckets come out balanced even when one broker
second or one feed holds a third of all rows (ties on the leading key are
split on the trailing ones).  A window per bucket handles the rows inside it,
and a small table of per-bucket summaries (one row per bucket, so bounded by
the bucket count) carries the state across bucket edges.

The bucketed rows are checkpointed once: the per-bucket window and the
summary must see the same bucket assignment, and a recomputation after an
executor loss must not re-sample different bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.session import shared_folder


def range_buckets(df: DataFrame, order: list[str], buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: the index of the key range of ``order`` each row falls in, materialised.

    Buckets are numbered in key order, so ``_bucket`` is non-decreasing
    along ``order``.
    """
    spark = df.sparkSession
    shared_folder(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)


def prior_max(df: DataFrame, value: str, order: list[str], out: str = "prior_max",
              buckets: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows strictly earlier in ``order``."""
    b = range_buckets(df, order, buckets)
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b_local = b.withColumn("_local", F.max(value).over(within))
    summary = b.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    carried = summary.withColumn(
        "_before", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", "_before")
    joined = b_local.join(F.broadcast(carried), "_bucket", "left")
    return joined.withColumn(out, F.greatest("_local", "_before")).drop("_bucket", "_local", "_before")


def previous_row(df: DataFrame, group: list[str], order: list[str], carry: list[str], prefix: str = "prev_",
                 buckets: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the row just before within ``group`` in ``order``."""
    b = range_buckets(df, [*group, *order], buckets)
    w = Window.partitionBy(*group, "_bucket").orderBy(*order)
    lagged = b
    for c in carry:
        lagged = lagged.withColumn(prefix + c, F.lag(c).over(w))
    lagged = lagged.withColumn("_first", F.row_number().over(w) == 1)
    last = b.groupBy(*group, "_bucket").agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    carried = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*group).orderBy("_bucket"))
    ).select(*group, "_bucket", "_carry")
    joined = lagged.join(F.broadcast(carried), [*group, "_bucket"], "left")
    for c in carry:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(prefix + c))
        )
    return joined.drop("_bucket", "_first", "_carry")
