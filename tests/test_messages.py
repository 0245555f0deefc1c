"""Tolerant parsing of topic records and the UTC time rules."""

import datetime as dt

from delayscope.operators import messages

# Made-up topic records covering malformed payloads.
PAYLOADS = [
    '{"event_type":"trip_update","route_id":"22","trip_id":"T","stop_id":"S","delay_seconds":12,"timestamp":1738540800}',
    '{"event_type":"trip_update","route_id":" 22","delay_seconds":"12","timestamp":1738540800}',
    '{"event_type":"trip_update","route_id":"22","delay_seconds":12.5,"timestamp":1738540800}',
    '  {"event_type":"trip_update","route_id":"22","delay_seconds":0,"timestamp":1738540800}  ',
    '[{"event_type":"trip_update"}]',
    '﻿{"event_type":"trip_update"}',
    '{"event_type": "trip_u',
    "null",
    "",
    None,
    '{"route_id":"22","delay_seconds":5,"timestamp":1738540800}',
    '{"event_type":"trip_update","route_id":"22","delay_seconds":5,"timestamp":1738540800000}',
    '{"event_type":"trip_update","route_id":"22","delay_seconds":5,"timestamp":"1738540800"}',
    '{"event_type":"vehicle_position","route_id":"22","latitude":45,"speed":0.0,"timestamp":1738540800,"extra":"x"}',
]


def records(spark, payloads, copies=()):
    ts = dt.datetime(2025, 2, 3, 0, 0, 1)
    rows = [(0, i, ts, v) for i, v in enumerate(payloads)] + [(0, i, ts, payloads[i]) for i in copies]
    return spark.createDataFrame(rows, "kafka_partition int, msg_offset long, msg_timestamp timestamp, value string")


def test_parse_tolerates_bad_payloads(spark):
    parsed = {r.msg_offset: r for r in messages.parse_trip_topic(records(spark, PAYLOADS, copies=(0, 1))).collect()}
    assert len(parsed) == len(PAYLOADS)
    assert parsed[0].delay_seconds == 12 and parsed[0].event_time == dt.datetime(2025, 2, 3)
    assert parsed[1].delay_seconds is None and parsed[1].route_id == " 22" and parsed[1].timestamp == 1738540800
    assert parsed[2].delay_seconds is None and parsed[2].route_id == "22"
    assert parsed[3].delay_seconds == 0
    for i in (4, 5, 6, 7, 8, 9):
        assert parsed[i].event_type is None and parsed[i].timestamp is None
    assert parsed[11].event_time is None and parsed[12].event_time is None
    assert parsed[13].latitude == 45.0 and parsed[13].speed == 0.0


def test_valid_events_and_ms_unit(spark):
    recs = records(spark, PAYLOADS)
    valid = {r.msg_offset for r in messages.valid_delay_events(messages.parse_trip_topic(recs)).collect()}
    assert valid == {0, 3, 10}
    ms = {r.msg_offset for r in messages.valid_delay_events(messages.parse_trip_topic(recs, unit="ms")).collect()}
    assert ms == {11}


def test_quarantine_reasons(spark):
    reasons = {r.msg_offset: r.reason for r in messages.quarantine_reasons(records(spark, PAYLOADS, (4,))).collect()}
    assert reasons == {
        1: "bad_delay", 2: "bad_delay", 4: "not_json_object", 5: "not_json_object", 6: "not_json_object",
        7: "not_json_object", 8: "not_json_object", 9: "not_json_object", 10: "no_event_type",
        11: "bad_timestamp", 12: "bad_timestamp",
    }


def test_minute_topic_timestamps(spark):
    texts = ["2024-01-01 00:01:00Z", "2024-01-01T00:01:00.000Z", "2024-01-01 00:01:00", "not-a-time",
             "2024-01-01", "2024-01-01 23:59:00", "2024-01-01T00:01:00.123456789Z", "2024-02-30 00:00:00"]
    payloads = [f'{{"window_start":"{t}","route_id":"A","avg_delay_seconds":1}}' for t in texts]
    payloads.append('{"window_start":"2024-01-01 00:01:00","route_id":"A","avg_delay_seconds":"3"}')
    parsed = {r.msg_offset: r for r in messages.parse_minute_topic(records(spark, payloads)).collect()}
    same = dt.datetime(2024, 1, 1, 0, 1)
    assert [parsed[i].window_start_ts for i in range(3)] == [same] * 3
    assert parsed[3].window_start_ts is None and parsed[4].window_start_ts is None
    assert parsed[5].event_date == dt.date(2024, 1, 1)
    assert parsed[6].window_start_ts == dt.datetime(2024, 1, 1, 0, 1, 0, 123456)
    assert parsed[7].window_start_ts is None
    assert parsed[8].avg_delay_seconds is None and parsed[0].avg_delay_seconds == 1.0


def test_dates_ignore_session_zone(spark):
    from delayscope.functions.timefns import utc_date, utc_hour
    from pyspark.sql import functions as F

    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        row = spark.range(1).select(
            utc_date(F.timestamp_seconds(F.lit(1704067140))).alias("d"),
            utc_hour(F.timestamp_seconds(F.lit(1704067140))).alias("h"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2023, 12, 31) and row.h == 23


def test_default_build_day_is_yesterday_utc():
    from delayscope.functions.timefns import default_day_range, look_back_start

    assert default_day_range(dt.date(2025, 3, 2)) == (dt.date(2025, 3, 1), dt.date(2025, 3, 2))
    start, end = default_day_range()
    assert (end - start).days == 1 and end == dt.datetime.now(dt.timezone.utc).date()
    assert look_back_start("2025-03-02", 7) == dt.date(2025, 2, 23)


# Made-up records that a lenient JSON reader accepts, each with the reason that sets it aside.
LENIENT = {
    '{"event_type":"trip_update","route_id":22,"timestamp":1738540800}': None,
    '{"event_type":"trip_update","trip_id":true,"route_id":"22","timestamp":1738540800}': None,
    '{"event_type":7,"route_id":"22","timestamp":1738540800}': "no_event_type",
    '{"event_type":"trip_update","route_id":"22","timestamp":1738540800} xyz': "not_json_object",
    '{"event_type":"trip_update","route_id":"22","timestamp":1738540800}{"event_type":"trip_update"}': "not_json_object",
    '{"event_type":"trip_update","route_id":"22","timestamp":1738540800}]': "not_json_object",
    '{"event_type":"trip_update","route_id":"22","timestamp":1738540800},{"event_type":"x"}': "not_json_object",
    "{'event_type':'trip_update','route_id':'22','timestamp':1738540800}": "not_json_object",
    '{"event_type":"trip_update","route_id":"a} b","x":{"route_id":5},"timestamp":1738540800}': None,
    '{"event_type":"trip_update","route_id":"22","latitude":"NaN","timestamp":1738540800}': None,
}


def test_wrong_types_and_trailing_text_are_refused(spark):
    recs = records(spark, list(LENIENT))
    got = {r.msg_offset: r for r in messages.parse_trip_topic(recs).collect()}
    assert [got[i].route_id for i in range(10)] == [None, "22", "22", None, None, None, None, None, "a} b", "22"]
    assert [got[i].timestamp is None for i in range(10)] == [False] * 3 + [True] * 5 + [False] * 2
    assert got[1].trip_id is None and got[2].event_type is None and got[9].latitude is None
    reasons = {r.msg_offset: r.reason for r in messages.quarantine_reasons(recs).collect()}
    assert reasons == {i: reason for i, reason in enumerate(LENIENT.values()) if reason}
