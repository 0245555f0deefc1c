"""delayscope: transit real-time delay analytics on Spark.

The package turns GTFS-Realtime feed snapshots and the JSON message topics
built from them into per-route delay statistics and a date-partitioned
warehouse table, then answers report questions over that table.  Every
transform is a function from DataFrames to DataFrames, so the same logic runs
in batch and in Structured Streaming; I/O lives in ``sources`` and the jobs in
``plans`` and ``streaming``.
"""

__all__ = ["schemas", "session"]
