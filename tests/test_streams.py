import json
from collections import Counter
from datetime import datetime, timedelta

from tests.conftest import log_frame
from wattlake.operators.silver import silver_view
from wattlake.plans.lakehouse import Lakehouse
from wattlake.streaming import aggregates, refresh
from wattlake.streaming.medallion import MedallionPaths, await_caught_up, ensure_streams

AS_OF = datetime(2026, 3, 28, 12, 0, 0)


def reading(ts, power):
    return json.dumps({"timestamp": ts, "site_id": "s1", "building_id": "b1", "asset_id": "a1",
                       "power_consumption": power})


def deliver(spark, folder, bodies, first_offset, start):
    log_frame(spark, bodies, start=start, first_offset=first_offset).write.mode(
        "append").parquet(folder)


def test_restarts_lose_and_repeat_nothing_and_late_rows_update_old_hours(spark, scratch):
    paths = MedallionPaths.under(f"{scratch}/input", scratch)
    t0 = datetime(2026, 3, 1, 10, 0)
    deliver(spark, paths.telemetry_log,
            [reading("2026-03-01T10:05:00Z", 100.0), reading("2026-03-01T11:05:00Z", 200.0)],
            0, t0)
    ensure_streams(spark, paths, available_now=True)
    lake = Lakehouse(spark, scratch, scratch, AS_OF)
    first = silver_view(lake.table("silver")).collect()
    ensure_streams(spark, paths, available_now=True)  # restart with no new input
    assert sorted(silver_view(lake.table("silver")).collect()) == sorted(first)

    # A late reading for the first hour, plus a replayed copy of offset 0.
    deliver(spark, paths.telemetry_log, [reading("2026-03-01T10:05:00Z", 100.0)], 0, t0)
    deliver(spark, paths.telemetry_log, [reading("2026-03-01T10:59:00Z", 50.0)], 2,
            t0 + timedelta(hours=30))
    ensure_streams(spark, paths, available_now=True)
    assert lake.table("silver").count() == 3

    out = f"{scratch}/hourly"
    aggregates.start_gold_aggregate(spark, "hourly_energy", paths.silver, out,
                                    f"{paths.checkpoints}/hourly", available_now=True,
                                    max_files_per_trigger=1).awaitTermination()
    hours = {r.hour: r.total_energy_kwh
             for r in aggregates.read_gold_aggregate(spark, "hourly_energy", out).collect()}
    assert hours == {10: 0.15, 11: 0.2}


def test_refresh_cycle_is_idempotent(spark, scratch):
    paths = MedallionPaths.under(f"{scratch}/input", scratch)
    deliver(spark, paths.telemetry_log,
            [reading("2026-03-01T10:05:00Z", 100.0), reading("2026-03-02T11:05:00Z", 200.0)],
            0, datetime(2026, 3, 1, 10, 0))
    events = f"{scratch}/raw"
    log_frame(spark, [json.dumps({"event_id": "e1", "timestamp": "2026-03-03T00:07:00Z"})]
              ).write.parquet(f"{events}/event_log.parquet")
    lake = Lakehouse(spark, f"{scratch}/lake", events, AS_OF)
    first = sorted(refresh.gold_refresh_cycle(spark, lake, paths).collect())
    times = sorted(lake.table("dim_time").collect())
    second = sorted(refresh.gold_refresh_cycle(spark, lake, paths).collect())
    assert first == second and sorted(lake.table("dim_time").collect()) == times
    assert {r.time_id for r in times} >= {r.time_id for r in first}
    assert 202603030007 in {r.time_id for r in times}


def test_copies_are_dropped_and_late_messages_kept(spark, scratch):
    from wattlake.streaming.medallion import start_bronze_stream

    paths = MedallionPaths.under(f"{scratch}/input", scratch)
    t0 = datetime(2026, 3, 1, 10, 0)
    bodies = [reading("2026-03-01T10:05:00Z", 100.0), reading("2026-03-01T10:06:00Z", 100.0)]
    deliver(spark, paths.telemetry_log, bodies, 0, t0)
    start_bronze_stream(spark, paths, available_now=True).awaitTermination()
    deliver(spark, paths.telemetry_log, bodies[:1], 0, t0)  # a replayed copy
    deliver(spark, paths.telemetry_log, [reading("2026-03-02T10:00:00Z", 5.0)], 2, t0 + timedelta(days=20))
    deliver(spark, paths.telemetry_log, [reading("2026-03-01T10:07:00Z", 5.0)], 3, t0)  # 20 days late
    start_bronze_stream(spark, paths, available_now=True).awaitTermination()
    assert spark.read.parquet(paths.bronze).count() == 4


def test_reports_see_rows_added_later_and_years_long_past(spark, data_root, scratch):
    from wattlake.plans import queries

    folder = f"{data_root}/sf0.001"
    for name in ("telemetry_log", "event_log", "metadata_log", "placements", "sites"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/copy/{name}.parquet")
    before = queries.telemetry_quality_check(spark, f"{scratch}/copy").first().element_count
    extra = log_frame(spark, [reading("0001-01-01T00:00:00Z", 5.0)], first_offset=10 ** 9)
    extra.write.mode("append").parquet(f"{scratch}/copy/telemetry_log.parquet")
    assert queries.telemetry_quality_check(spark, f"{scratch}/copy").first().element_count == before + 1
    assert queries.site_avg_daily_energy(spark, f"{scratch}/copy").count() > 0


def test_backfill_rerun_leaves_bronze_unchanged(spark, data_root):
    import os

    from wattlake.plans.queries import AS_OF as QUERY_AS_OF, backfill_bronze
    from wattlake.session import fresh_folder

    lake = Lakehouse(spark, fresh_folder(spark, "backfill-test"),
                     os.path.join(data_root, "sf0.001"), QUERY_AS_OF)
    first = backfill_bronze(lake).collect()
    again = backfill_bronze(lake).collect()
    assert len(again) == len(first) and Counter(map(repr, again)) == Counter(map(repr, first))


def test_waiting_for_a_stream_ends_while_data_keeps_arriving(spark):
    endless = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 10).load()
    query = endless.writeStream.format("noop").start()
    try:
        await_caught_up(query)
        assert query.isActive and query.lastProgress["numInputRows"] == 10
    finally:
        query.stop()


def test_refresh_waits_for_a_running_stream_without_stopping_it(spark, scratch):
    from wattlake.streaming.medallion import running, start_bronze_stream, stop_streams

    paths = MedallionPaths.under(f"{scratch}/input", scratch)
    deliver(spark, paths.telemetry_log, [reading("2026-03-01T10:05:00Z", 100.0)], 0,
            datetime(2026, 3, 1, 10, 0))
    live = start_bronze_stream(spark, paths, trigger="1 second")
    try:
        ensure_streams(spark, paths, available_now=True)
        assert running(spark, paths.query_name("bronze")).id == live.id and live.isActive
        assert spark.read.parquet(paths.silver).count() == 1
    finally:
        stop_streams(spark, paths)


def test_streams_over_an_empty_log_read_as_empty(spark, scratch):
    from wattlake.streaming import loads

    folder = f"{scratch}/events"
    log_frame(spark, []).write.parquet(folder)
    out = f"{scratch}/fact_event"
    loads.start_fact_event_stream(spark, folder, out, f"{scratch}/_ckpt",
                                  available_now=True).awaitTermination()
    assert loads.read_fact_event(spark, out).count() == 0


def test_stream_loads_keep_winners_whatever_batch_they_arrive_in(spark, scratch):
    from wattlake.streaming import loads

    placements = spark.createDataFrame([("s1", "b1", "a1")],
                                       "site_id string, building_id string, asset_id string")
    meta_in, meta_out = f"{scratch}/meta", f"{scratch}/dim_asset"
    t0 = datetime(2026, 3, 1)

    def meta(kind):
        return json.dumps({"asset_id": "a1", "asset_type": kind})

    def run_meta():
        loads.start_dim_asset_stream(spark, meta_in, meta_out, f"{scratch}/_c/meta",
                                     available_now=True).awaitTermination()

    deliver(spark, meta_in, [meta("Pump")], 5, t0 + timedelta(days=2))  # newest first
    run_meta()
    deliver(spark, meta_in, [meta("AHU")], 1, t0)  # an older message arrives later
    run_meta()
    rows = loads.read_dim_asset(spark, meta_out, placements, AS_OF).collect()
    assert [(r.asset_type, r.building_id) for r in rows] == [("Pump", "b1")]

    events_in, events_out = f"{scratch}/events", f"{scratch}/fact_event"

    def event(kind):
        return json.dumps({"event_id": "e1", "asset_id": "a1", "event_type": kind,
                           "timestamp": "2026-03-01T00:00:00Z"})

    def run_events():
        loads.start_fact_event_stream(spark, events_in, events_out, f"{scratch}/_c/events",
                                      available_now=True).awaitTermination()

    deliver(spark, events_in, [event("Alarm")], 7, t0 + timedelta(hours=5))
    run_events()
    deliver(spark, events_in, [event("Fault")], 3, t0)  # the first arrival, delivered late
    run_events()
    deliver(spark, events_in, [event("Warning")], 9, t0 + timedelta(hours=9))
    run_events()
    assert [r.event_type for r in loads.read_fact_event(spark, events_out).collect()] == ["Fault"]
