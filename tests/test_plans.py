"""Physical plan shape: broadcast of checked dimensions, pruning, and JVM-side operators."""

import datetime as dt

from delayscope.operators import delays, messages
from delayscope.plans import landed_queries
from delayscope.sources.warehouse import read_warehouse
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_routes_file_is_broadcast(spark, tmp_folder):
    recs = spark.createDataFrame([(0, 0, dt.datetime(2024, 1, 1), '{"window_start":"2024-01-01 00:00:00","route_id":"A","avg_delay_seconds":1}')],
                                 "kafka_partition int, msg_offset long, msg_timestamp timestamp, value string")
    spark.createDataFrame([("A", "a", "Alpha")], "route_id string, route_short_name string, route_long_name string"
                          ).write.parquet(tmp_folder + "/routes")
    p = plan(delays.daily_enriched(messages.parse_minute_topic(recs), spark.read.parquet(tmp_folder + "/routes")))
    assert "BroadcastHashJoin" in p


def test_filter_runs_before_deduplication_and_raw_text_is_not_shuffled(spark):
    folder = str(data_dir() / "sf0.001")
    p = plan(landed_queries.parse_vehicle_messages(spark, folder))
    below = p[p.index("Exchange"):]
    assert "vehicle_position" in below and "value#" not in p[p.index("Exchange"):p.index("Exchange") + 200]


def test_each_record_is_parsed_once(spark):
    folder = str(data_dir() / "sf0.001")
    for query in (landed_queries.valid_delay_events, landed_queries.minute_route_delay, landed_queries.parse_delay_messages):
        tree = query(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert not any("from_json" in line for line in tree.splitlines() if "Filter" in line)
        assert sum("from_json" in line for line in tree.splitlines()) == 1


def test_warehouse_date_filter_prunes_partitions(spark, tmp_folder):
    spark.createDataFrame([("A", 1.0, dt.date(2024, 1, 1))], "route_id string, avg_delay_seconds double, event_date date"
                          ).write.partitionBy("event_date").parquet(tmp_folder + "/wh")
    df = read_warehouse(spark, tmp_folder + "/wh").where("event_date >= DATE'2024-01-01'")
    assert "PartitionFilters: [isnotnull(event_date" in plan(df)


def test_broker_time_bound_reaches_the_scan(spark, tmp_folder):
    from pyspark.sql import functions as F

    from delayscope.operators.messages import parse_minute_topic
    from delayscope.sources.landed import read_topic_path

    spark.createDataFrame([(0, 0, dt.datetime(2024, 1, 1), "{}")],
                          "kafka_partition int, msg_offset long, msg_timestamp timestamp, value string"
                          ).write.parquet(tmp_folder + "/topic")
    records = read_topic_path(spark, tmp_folder + "/topic").where(F.col("msg_timestamp") >= F.lit(dt.datetime(2024, 1, 1)))
    p = plan(parse_minute_topic(records))
    assert "PushedFilters: [IsNotNull(msg_timestamp), GreaterThanOrEqual(msg_timestamp" in p
