"""Hand-computed cases of the delivery audit, the field profile and incidents."""

from datetime import datetime, timedelta

from tests.conftest import log_frame
from wattlake.operators import deliveries, incidents

T0 = datetime(2026, 3, 1)


def test_lost_replayed_and_resent_messages(spark):
    first = log_frame(spark, ["a", "b", "", "a", ""])
    log = (first.union(first.limit(2))  # replayed copies
           .union(log_frame(spark, ["b", "c"], start=T0 + timedelta(days=1), first_offset=9))
           .union(log_frame(spark, ["c"], start=T0, partition=1, first_offset=4)))  # the earlier "c"
    rows = deliveries.topic_delivery_audit({"t": log, "none": log.limit(0)}).collect()
    assert sorted(map(tuple, rows)) == [("t", 0, 0, 10, 7, 4, 2, 3), ("t", 1, 4, 4, 1, 0, 0, 0)]
    assert [tuple(r) for r in deliveries.missing_offset_ranges(log).collect()] == [(0, 5, 8)]


def test_fields_are_listed_with_their_types(spark):
    bodies = ['{"a": 1, "b": "1"}', '{"a": "x", "b": null}', '{"a": NaN, "A": true}', '{"a": {"b": 1}, "c": []}',
              "{}", "[1]", "", "{\"a\":", b"\xff"]
    rows = deliveries.message_field_profile({"t": (log_frame(spark, bodies), ["a", "b"])}).collect()
    assert sorted((r.field or "", r.json_type or "", r.messages, r.is_known) for r in rows) == [
        ("", "", 4, None), ("A", "boolean", 1, False), ("a", "number", 2, True), ("a", "object", 1, True),
        ("a", "string", 1, True), ("b", "null", 1, True), ("b", "string", 1, True), ("c", "array", 1, False)]
    number = next(r for r in rows if (r.field, r.json_type) == ("a", "number"))
    assert number.last_arrival - number.first_arrival == timedelta(minutes=2)


def test_incidents_end_after_half_an_hour_of_silence(spark):
    def event(name, minutes, asset, severity, micros=0):
        return name, T0 + timedelta(minutes=minutes, microseconds=micros), asset, severity

    events = spark.createDataFrame(
        [event("e3", 0, "a2", "Low"), event("e2", 0, "a1", None), event("e1", 30, "a1", "High"), event("e4", 60, "a1", "HIGH", 1),
         event("e5", 61, "elsewhere", "High"), ("e6", None, "a1", "High")],
        "event_id string, event_time timestamp, asset_id string, severity string")
    placements = spark.createDataFrame([("b", "a1"), ("b", "a1"), ("b", "a2"), ("c", "a2")], "building_id string, asset_id string")
    assert sorted(map(tuple, incidents.building_incidents(events, placements).collect())) == [
        ("b", T0, T0 + timedelta(minutes=30), 3, 2, "a1", "High"),
        ("b", T0 + timedelta(minutes=60, microseconds=1), T0 + timedelta(minutes=60, microseconds=1), 1, 1, "a1", None),
        ("c", T0, T0, 1, 1, "a2", "Low")]


def test_faults_count_for_the_mode_before_them(spark):
    readings = spark.createDataFrame(
        [("a", T0, "Idle"), ("a", T0, None), ("a", T0 + timedelta(hours=2), None), ("b", T0, "Idle"), ("b", T0, "Idle")],
        "asset_id string, ingestion_timestamp timestamp, operating_mode string")
    faults = spark.createDataFrame(
        [(f"e{i}", "a", "Fault", T0 + timedelta(hours=h)) for i, h in enumerate([-1, 0, 1, 3])] + [("x", "a", "Alarm", T0)],
        "event_id string, asset_id string, event_type string, ingestion_timestamp timestamp")
    rows = incidents.asset_fault_rate_by_mode(faults, readings, T0 + timedelta(days=1)).collect()
    assert sorted(map(tuple, rows), key=repr) == [
        ("a", "Idle", 1, 2, 2000.0, 2000 / 3), ("a", None, 2, 2, 1000.0, 1000.0), ("b", "Idle", 2, 0, 0.0, 2000 / 3)]
