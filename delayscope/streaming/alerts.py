"""Live alerts when a route turns late, and when it has recovered."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from delayscope.operators.audits import BROKER_ORDER
from delayscope.operators.messages import RECORD_KEY, parse_minute_topic
from delayscope.streaming.live_delays import start_with_state_partitions

ALERT = "route_id string, changed_at timestamp, status string, avg_delay_seconds double"
LATE_SECONDS = 60.0


def delay_alerts(records: DataFrame, late_seconds: float = LATE_SECONDS) -> DataFrame:
    """One row each time a route's minute mean goes above ``late_seconds`` or back.

    Routes start on time.  A minute counts only if it is later than all minutes of its route before it in broker
    order, so replays and late records change nothing.  Each route keeps its last minute and whether
    it is late; results don't depend on how the stream is cut into micro-batches.
    """

    def turns(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, late = state.get if state.exists else (-(1 << 62), False)
        minutes = pd.concat(batches).sort_values(BROKER_ORDER, ignore_index=True)  # each batch counts its rows from 0
        at = minutes["window_start_ts"].astype("datetime64[us]").astype("int64")
        newest = at.cummax().shift(fill_value=last).clip(lower=last)
        minutes = minutes[at > newest]
        if len(minutes):
            now = minutes["avg_delay_seconds"] > late_seconds
            turned = minutes[now != now.shift(fill_value=late).astype(bool)]
            state.update((int(at.max()), bool(now.iloc[-1])))
            yield pd.DataFrame({
                "route_id": key[0], "changed_at": turned["window_start_ts"],
                "status": now[turned.index].map({True: "late", False: "recovered"}),
                "avg_delay_seconds": turned["avg_delay_seconds"]})

    minutes = parse_minute_topic(records, dedupe=False, keep=("msg_timestamp",)).where(
        "window_start_ts IS NOT NULL AND route_id IS NOT NULL AND avg_delay_seconds IS NOT NULL")
    return minutes.select("route_id", "window_start_ts", "avg_delay_seconds", "msg_timestamp", *RECORD_KEY).groupBy(
        "route_id").applyInPandasWithState(turns, ALERT, "last long, late boolean", "append", GroupStateTimeout.NoTimeout)


def start_delay_alerts(records: DataFrame, sink_folder: str, checkpoint: str, available_now: bool = False,
                       processing_time: str = "30 seconds", state_partitions: int | None = None):
    """Append alerts to a Parquet folder as they arise, each once, across restarts too."""
    writer = delay_alerts(records).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return start_with_state_partitions(records.sparkSession, state_partitions, lambda: writer.start(sink_folder))
