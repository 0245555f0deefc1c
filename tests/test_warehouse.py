"""Warehouse writes: replace and append modes, backfills, repair, registration and layouts."""

import datetime as dt

from pyspark.sql import functions as F

from delayscope.plans import warehouse_jobs
from delayscope.sources.static import load_routes, read_schedule_csv, typed_stops
from delayscope.sources.warehouse import read_warehouse

D = dt.date


def minute_records(spark, rows):
    payloads = [f'{{"window_start":"{ws}","window_end":"x","route_id":"{r}","avg_delay_seconds":{m}}}'
                for ws, r, m in rows]
    return spark.createDataFrame([(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(payloads)],
                                 "kafka_partition int, msg_offset long, msg_timestamp timestamp, value string")


def routes(spark):
    return spark.createDataFrame([("A", "a", "Alpha"), ("A", "a", "Alpha"), ("A", "a2", "Alpha two")],
                                 "route_id string, route_short_name string, route_long_name string")


RECS = [("2024-01-01 10:00:00", "A", 0), ("2024-01-01 10:01:00", "A", 120), ("2024-01-01 23:59:00", "B", 5),
        ("2024-01-02 00:00:00", "A", 7)]


def test_replace_is_idempotent_and_append_duplicates(spark, tmp_folder):
    recs = minute_records(spark, RECS)
    for _ in range(2):
        out = warehouse_jobs.nightly_build(spark, recs, routes(spark), f"{tmp_folder}/wh", "2024-01-01", "2024-01-02")
    got = sorted((r.route_id, r.route_short_name, r.avg_delay_seconds) for r in out.collect())
    assert got == [("A", "a", 60.0), ("A", "a2", 60.0), ("B", None, 5.0)]
    for _ in range(2):
        warehouse_jobs.nightly_build(spark, recs, None, f"{tmp_folder}/app", "2024-01-01", "2024-01-02", mode="append")
    assert read_warehouse(spark, f"{tmp_folder}/app").count() == 4


def partition_files(location, date):
    import os

    folder = os.path.join(location, f"event_date={date}")
    return sorted((f, os.stat(os.path.join(folder, f)).st_mtime_ns) for f in os.listdir(folder)
                  if f.endswith(".parquet"))


def test_backfill_clears_empty_dates_and_keeps_others(spark, tmp_folder):
    wh = f"{tmp_folder}/wh"
    old = spark.createDataFrame(
        [("Z", None, None, 1.0, D(2023, 12, 31)), ("Z", None, None, 2.0, D(2024, 1, 1)),
         ("Z", None, None, 3.0, D(2024, 1, 3))],
        "route_id string, route_short_name string, route_long_name string, avg_delay_seconds double, event_date date")
    old.write.partitionBy("event_date").parquet(wh)
    untouched = partition_files(wh, "2023-12-31")
    table = warehouse_jobs.backfill(spark, minute_records(spark, RECS), None, wh, "2024-01-01", "2024-01-04")
    assert partition_files(wh, "2023-12-31") == untouched
    got = sorted((str(r.event_date), r.route_id, r.avg_delay_seconds) for r in table.collect())
    assert got == [("2023-12-31", "Z", 1.0), ("2024-01-01", "A", 60.0), ("2024-01-01", "B", 5.0),
                   ("2024-01-02", "A", 7.0)]


def test_repair_rewrites_only_duplicated_rows(spark, tmp_folder):
    wh = f"{tmp_folder}/wh"
    rows = [("A", None, None, 1.0, D(2024, 1, 1))] * 2 + [("A", None, None, 2.0, D(2024, 1, 1)),
                                                           ("B", None, None, 3.0, D(2024, 1, 2))]
    spark.createDataFrame(rows, "route_id string, route_short_name string, route_long_name string, "
                                "avg_delay_seconds double, event_date date").write.partitionBy("event_date").parquet(wh)
    clean, dirty = partition_files(wh, "2024-01-02"), partition_files(wh, "2024-01-01")
    got = sorted((r.route_id, r.avg_delay_seconds) for r in warehouse_jobs.repair_duplicates(spark, wh).collect())
    assert got == [("A", 1.0), ("A", 2.0), ("B", 3.0)]
    assert partition_files(wh, "2024-01-02") == clean and partition_files(wh, "2024-01-01") != dirty


def test_registration_is_idempotent(spark, tmp_folder):
    wh = f"{tmp_folder}/wh"
    spark.createDataFrame([("A", 1.0, D(2024, 1, 1)), ("B", 2.0, D(2024, 1, 2))],
                          "route_id string, avg_delay_seconds double, event_date date"
                          ).write.partitionBy("event_date").parquet(wh)
    for _ in range(2):
        name = warehouse_jobs.register_warehouse(spark, wh, "transit_test", "daily")
    assert spark.table(name).count() == 2
    assert spark.table(name).where(F.col("event_date") == D(2024, 1, 2)).count() == 1


def test_mixed_layouts_and_empty_folder(spark, tmp_folder):
    wh = f"{tmp_folder}/wh"
    spark.createDataFrame([("A", 1.0, D(2024, 1, 1))], "route_id string, avg_delay_seconds double, event_date date"
                          ).write.partitionBy("event_date").parquet(wh)
    spark.createDataFrame([("B", "b", "Bee", 2.0, D(2024, 1, 2))],
                          "route_id string, route_short_name string, route_long_name string, "
                          "avg_delay_seconds double, event_date date").write.mode("append").partitionBy(
        "event_date").parquet(wh)
    got = sorted(tuple(r) for r in read_warehouse(spark, wh).collect())
    assert got == [("A", None, None, 1.0, D(2024, 1, 1)), ("B", "b", "Bee", 2.0, D(2024, 1, 2))]
    empty = f"{tmp_folder}/empty"
    spark.createDataFrame([], "route_id string, event_date date").write.parquet(empty)
    assert read_warehouse(spark, empty).columns == ["route_id", "route_short_name", "route_long_name",
                                                    "avg_delay_seconds", "event_date"]


def test_routes_csv_keeps_text(spark, tmp_folder):
    # A made-up routes file with a byte-order mark, quotes, commas and a line break.
    path = f"{tmp_folder}/routes.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write('﻿route_id,route_short_name,route_long_name,route_type\n007,"a ""b"", c", Gare Léon ,3\n8,,"x\ny",3\n')
    rows = load_routes(spark, path).collect()
    assert [tuple(r) for r in rows] == [("007", 'a "b", c', " Gare Léon "), ("8", None, "x\ny")]
    assert read_schedule_csv(spark, f"{tmp_folder}/absent.txt") is None
    assert load_routes(spark, f"{tmp_folder}/absent.txt") is None


def test_large_schedule_file_is_read_in_parts(spark, tmp_folder):
    lines = [f'{k},"a ""q"" {k}",0{k}' for k in range(20000)]
    for name, extra in (("plain", []), ("broken", ['x,"two\nlines",1'])):
        with open(f"{tmp_folder}/{name}.txt", "w") as f:
            f.write("\n".join(["trip_id,stop_name,stop_sequence", *lines, *extra]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        plain, broken = (read_schedule_csv(spark, f"{tmp_folder}/{n}.txt") for n in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 3
        expected = {(str(k), f'a "q" {k}', f"0{k}") for k in range(20000)}
        assert set(map(tuple, plain.collect())) == expected
        assert set(map(tuple, broken.collect())) == expected | {("x", "two\nlines", "1")}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_decimal_numbers_are_coordinates(spark):
    texts = ["NaN", "Infinity", "-inf", "1e999", "1.5d", "", None, " 52.5 ", "0", "-.5", "1e1", "0x1p3"]
    stops = spark.createDataFrame([(str(k), "n", t, t, "0", None) for k, t in enumerate(texts)],
                                  "stop_id string, stop_name string, stop_lat string, stop_lon string, location_type string, parent_station string")
    got = {int(r.stop_id): r.stop_lat for r in typed_stops(stops).collect()}
    assert [got[k] for k in range(len(texts))] == [None] * 7 + [52.5, 0.0, -0.5, 10.0, None]


def test_command_line_nightly_and_register(spark, tmp_folder):
    from delayscope.plans import cli

    src = f"{tmp_folder}/topic"
    minute_records(spark, RECS).write.parquet(src)
    args = cli.parser().parse_args(["nightly", "--minute-topic", src, "--warehouse", f"{tmp_folder}/wh",
                                    "--start", "2024-01-01", "--end", "2024-01-03"])
    args.run(spark, args)
    assert read_warehouse(spark, f"{tmp_folder}/wh").count() == 3
    args = cli.parser().parse_args(["register", "--warehouse", f"{tmp_folder}/wh", "--database", "cli_test"])
    args.run(spark, args)
    assert spark.table("cli_test.route_delay_daily").count() == 3


def test_union_by_name_and_file_count(spark, tmp_folder):
    from delayscope.sources.warehouse import union_daily_frames, warehouse_files

    narrow = spark.createDataFrame([("A", 1.0, D(2024, 1, 1))], "route_id string, avg_delay_seconds double, event_date date")
    wide = spark.createDataFrame([("A", "a", "Alpha", 1.0, D(2024, 1, 1))],
                                 "route_id string, route_short_name string, route_long_name string, "
                                 "avg_delay_seconds double, event_date date")
    both = union_daily_frames(narrow, wide)
    assert both.count() == 2 and both.columns[:3] == ["route_id", "route_short_name", "route_long_name"]
    both.write.partitionBy("event_date").parquet(f"{tmp_folder}/wh")
    files = warehouse_files(spark, f"{tmp_folder}/wh").collect()
    assert [(r.event_date, r.rows) for r in files] == [(D(2024, 1, 1), 2)] and files[0].files >= 1


def test_schedule_folder_loads_present_files(spark, tmp_folder):
    from delayscope.sources.static import read_schedule_folder, typed_stops

    with open(f"{tmp_folder}/stops.txt", "w", encoding="utf-8") as f:
        f.write("stop_id,stop_name,stop_lat,stop_lon,location_type,parent_station\n"
                "S1,Main, 42.1 ,-71.0,0,\nS1,Main, 42.1 ,-71.0,0,\nS2,Bad,x,,1,P\n")
    with open(f"{tmp_folder}/agency.txt", "w", encoding="utf-8") as f:
        f.write("agency_id,agency_name\nA,Transit\n")
    tables = read_schedule_folder(spark, tmp_folder)
    assert sorted(tables) == ["agency", "stops"]
    stops = sorted(tuple(r) for r in typed_stops(tables["stops"]).collect())
    assert stops == [("S1", "Main", 42.1, -71.0, 0, None), ("S2", "Bad", None, None, 1, "P")]


def test_registration_follows_the_folder(spark, tmp_folder):
    for part, day in (("one", D(2024, 1, 1)), ("two", D(2024, 1, 2))):
        spark.createDataFrame([(part, 1.0, day)], "route_id string, avg_delay_seconds double, event_date date"
                              ).write.partitionBy("event_date").parquet(f"{tmp_folder}/{part}")
        name = warehouse_jobs.register_warehouse(spark, f"{tmp_folder}/{part}", "transit_moved", "daily")
        assert [(r.route_id, r.event_date) for r in spark.table(name).collect()] == [(part, day)]
    assert spark.read.parquet(f"{tmp_folder}/one").count() == 1


def test_registration_quotes_paths_and_properties(spark, tmp_folder):
    wh = f"{tmp_folder}/it's here"
    spark.createDataFrame([("A", 1.0, D(2024, 1, 1))], "route_id string, avg_delay_seconds double, event_date date"
                          ).write.partitionBy("event_date").parquet(wh)
    name = warehouse_jobs.register_warehouse(spark, wh, "transit_quotes", "daily", {"team": "o'neil", "compression": "snappy"})
    assert spark.table(name).count() == 1


def test_compaction_merges_only_dates_with_several_files(spark, tmp_folder):
    import datetime as dt

    from delayscope.plans.warehouse_jobs import compact_warehouse

    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = "route_id string, route_short_name string, route_long_name string, avg_delay_seconds double, event_date date"
    for rows in ([("A", None, None, 1.0, one), ("A", None, None, 1.0, two)], [("A", None, None, 1.0, two)]):
        spark.createDataFrame(rows, schema).repartition("event_date").write.partitionBy("event_date").mode(
            "append").parquet(f"{tmp_folder}/table")
    got = sorted(map(tuple, compact_warehouse(spark, f"{tmp_folder}/table").collect()))
    assert got == [(one, 1, 1, 1), (two, 2, 1, 2)]
    again = sorted(map(tuple, compact_warehouse(spark, f"{tmp_folder}/table").collect()))
    assert again == [(one, 1, 1, 1), (two, 1, 1, 2)]


def test_late_records_rebuild_their_dates_only(spark, tmp_folder):
    import datetime as dt

    from delayscope.plans.warehouse_jobs import rebuild_late_dates

    # Made-up minute delays: the second one of January 1 arrives a day late.
    def record(offset, arrived, start, delay):
        value = f'{{"window_start":"{start}","window_end":"","route_id":"A","avg_delay_seconds":{delay}}}'
        return 0, offset, arrived, value

    records = spark.createDataFrame(
        [record(0, dt.datetime(2024, 1, 1), "2024-01-01 00:00:00", 10), record(1, dt.datetime(2024, 1, 2, 12), "2024-01-01 00:01:00", 30),
         record(2, dt.datetime(2024, 1, 2), "2024-01-02 00:00:00", 99), record(3, dt.datetime(2024, 1, 3), "unreadable", 1)],
        "kafka_partition int, msg_offset long, msg_timestamp timestamp, value string")
    spark.createDataFrame([("A", 10.0, dt.date(2024, 1, 1)), ("B", 5.0, dt.date(2024, 1, 2))],
                          "route_id string, avg_delay_seconds double, event_date date"
                          ).write.partitionBy("event_date").parquet(f"{tmp_folder}/table")
    for _ in range(2):
        table = rebuild_late_dates(spark, records, None, f"{tmp_folder}/table", "2024-01-02 06:00:00")
        assert sorted((r.route_id, r.avg_delay_seconds, r.event_date.day) for r in table.collect()) == [("A", 20.0, 1), ("B", 5.0, 2)]
