"""Expected delays, learned from past events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.timefns import utc_hour
from delayscope.operators.messages import RECORD_KEY
from delayscope.session import run_folder

# What an event's delay may depend on, from coarse to fine.  Each effect is learned from what the
# coarser ones leave unexplained.
EFFECTS = [["route_id"], ["hour"], ["route_id", "hour"], ["stop_id"], ["trip_id"]]


def delay_forecast(past: DataFrame, later: DataFrame, prior_events: float = 100.0) -> DataFrame:
    """Each later event's actual and predicted delay.

    A prediction is the past mean plus an effect for the event's route, hour, stop and trip.  An
    effect seen in n events is weakened by n / (n + ``prior_events``), so rare ones say little and
    ids that are NULL or new say nothing.  Only past events and the event's own route, trip, stop and time
    count.  Without past events there are no rows.
    """
    spark = past.sparkSession
    folder = run_folder(spark, "delay-effects")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    # Each effect builds on all coarser ones.  Written, they are worked out once, and Spark sees how small they are.
    fields = ["route_id", "trip_id", "stop_id", utc_hour(F.col("event_time")).alias("hour")]
    known = written(past.select("delay_seconds", *fields), "past")
    overall = written(known.agg(F.avg("delay_seconds").alias("expected")).where("expected IS NOT NULL"), "mean")
    known = known.crossJoin(F.broadcast(overall))
    asked = later.select(*RECORD_KEY, "delay_seconds", *fields).crossJoin(F.broadcast(overall))
    for keys in EFFECTS:
        effect = written(known.groupBy(*keys).agg(
            (F.sum(F.col("delay_seconds") - F.col("expected")) / (F.count("expected") + prior_events)).alias("effect")),
            "-".join(keys))
        known, asked = (
            side.join(effect, keys, "left").withColumn("expected", F.col("expected") + F.coalesce("effect", F.lit(0.0)))
            .drop("effect") for side in (known, asked))
    return asked.select(*RECORD_KEY, "delay_seconds", F.col("expected").alias("predicted_delay_seconds"))
