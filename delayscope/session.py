"""Session settings the jobs rely on, and where jobs put what they write.

All dates and hours in this package are UTC.  Jobs that write take an
explicit output location; when a caller has none, ``run_folder`` hands out a
fresh folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone every report is defined in."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names it; only when it is unset (a local session, as in tests)
    is a local folder created and registered as the checkpoint directory.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server owns the checkpoint directory
        return spark.conf.get("spark.checkpoint.dir").rstrip("/")
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="delayscope-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run's output."""
    return f"{shared_folder(spark)}/delayscope/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "delayscope", master: str | None = None,
                  shuffle_partitions: int | None = None, ui: bool = False) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and Arrow on.

    The web UI stays off unless ``ui`` is set; batch jobs are observed
    through their event logs instead.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "true" if ui else "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
