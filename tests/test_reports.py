from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from wattlake.functions import hour_key
from wattlake.operators import reports
from pyspark.sql import functions as F

AS_OF = datetime(2026, 3, 28, 12, 0, 0)
ENERGY = ("energy_id string, time_id bigint, site_id string, building_id string, "
          "asset_id string, energy_kwh decimal(10,2), updated_at timestamp")
TELEMETRY = ("telemetry_id string, time_id bigint, site_id string, building_id string, "
             "asset_id string, temperature decimal(5,2), humidity decimal(5,2), "
             "pressure decimal(6,2), vibration decimal(5,2), power_consumption decimal(10,2), "
             "operating_mode string, ingestion_timestamp timestamp")
EVENT = ("event_id string, time_id bigint, asset_id string, event_type string, "
         "severity string, message string, ingestion_timestamp timestamp")


def energy(spark, rows):
    """rows: (day 'yyyy-MM-dd', site, asset, kwh)."""
    data = [(f"k{i}", int(d.replace("-", "")) * 10000, s, "b", a,
             None if k is None else Decimal(str(k)), AS_OF) for i, (d, s, a, k) in enumerate(rows)]
    return spark.createDataFrame(data, ENERGY)


def dim_time_for(spark, fact):
    return fact.select("time_id").distinct().select(
        "time_id", F.to_date(F.col("time_id").cast("string"), "yyyyMMddHHmm").alias("date"))


def test_spikes_previous_observed_day(spark):
    days = ["2026-03-01", "2026-03-02", "2026-03-03", "2026-03-04", "2026-03-05"]
    fact = energy(spark, [(d, "s1", "a", k) for d, k in zip(days, [100, 120, 150, 0, 50])]
                  + [("2026-03-01", "s2", "a", 100), ("2026-03-08", "s2", "a", 130)])
    rows = reports.site_energy_spikes(fact, dim_time_for(spark, fact)).collect()
    assert [(r.site_id, r.date, r.pct_increase) for r in rows] == [
        ("s1", date(2026, 3, 3), 25.0), ("s2", date(2026, 3, 8), 30.0)]


def test_average_daily_energy_skips_missing_days(spark):
    fact = energy(spark, [("2026-03-01", "s1", "a", 10), ("2026-03-03", "s1", "a", 20)])
    row = reports.site_avg_daily_energy(fact, dim_time_for(spark, fact)).first()
    assert row.avg_daily_energy == 15.0


def test_top_assets_ties_and_null_totals(spark):
    rows = [("2026-03-01", "s", f"a{i:02d}", 5) for i in range(12)] + \
        [("2026-03-01", "s", "z", None), ("2026-03-01", "s", "top", 9)]
    got = reports.top_assets_by_energy(energy(spark, rows), 10).collect()
    assert [r.asset_id for r in got] == ["top"] + [f"a{i:02d}" for i in range(9)]
    few = reports.top_assets_by_energy(energy(spark, [("2026-03-01", "s", "z", None),
                                                      ("2026-03-01", "s", "y", 1)]), 10).collect()
    assert [r.asset_id for r in few] == ["y", "z"]


def test_unknown_site_gives_null_zero_and_no_rows(spark):
    fact = energy(spark, [("2026-03-01", "s1", "a", 1)])
    assert reports.site_total_energy(fact, "nope").first().total is None
    assert reports.site_active_assets(fact, "nope").first()["count"] == 0
    assert reports.site_daily_energy(fact, dim_time_for(spark, fact), "nope").count() == 0


def test_fault_threshold_and_window(spark):
    recent = AS_OF - timedelta(days=1)
    rows = [(f"x{i}", None, "a10", "Fault", "Low", "", recent) for i in range(10)] + \
        [(f"y{i}", None, "a11", "Fault", "Low", "", recent) for i in range(11)] + \
        [(f"z{i}", None, "a11", "fault", "Low", "", recent) for i in range(3)] + \
        [(f"w{i}", None, "old", "Fault", "Low", "", AS_OF - timedelta(days=31)) for i in range(20)]
    got = reports.frequent_fault_assets(spark.createDataFrame(rows, EVENT), AS_OF).collect()
    assert [(r.asset_id, r.fault_count) for r in got] == [("a11", 11)]


def test_silent_assets_ignore_null_recent_readings(spark):
    dim = spark.createDataFrame([("a",), ("b",), ("c",)], "asset_id string")
    now = AS_OF - timedelta(hours=1)
    tel = spark.createDataFrame(
        [("1", None, None, None, "a", None, None, None, None, None, None, now),
         ("2", None, None, None, None, None, None, None, None, None, None, now),
         ("3", None, None, None, "b", None, None, None, None, None, None,
          AS_OF - timedelta(hours=25))], TELEMETRY)
    assert sorted(r.asset_id for r in reports.silent_assets(dim, tel, AS_OF).collect()) == ["b", "c"]


def test_high_severity_counts_each_event_once(spark):
    fact = energy(spark, [("2026-03-01", "s1", "a", 1), ("2026-03-02", "s1", "a", 1),
                          ("2026-03-01", "s2", "b", 1)])
    events = spark.createDataFrame(
        [("e1", None, "a", "Warning", "High", "", AS_OF), ("e2", None, "a", "Fault", "high", "", AS_OF),
         ("e3", None, "b", "Fault", "High", "", AS_OF)], EVENT)
    assert reports.site_high_severity_count(events, fact, "s1").first().faults == 1
    overview = {r.site_id: r for r in reports.site_energy_overview(fact, events).collect()}
    assert overview["s1"].high_severity_events == 1 and overview["s1"].active_assets == 1
    assert overview["s1"].total_energy == Decimal("2.00")


def test_fan_out_repeats_each_reading_per_energy_row(spark):
    fact = energy(spark, [("2026-03-01", "s1", "a", 1), ("2026-03-02", "s1", "a", 1),
                          ("2026-03-03", "s1", "a", 1)])
    tel = spark.createDataFrame(
        [("1", None, None, None, "a", Decimal("20.00"), None, None, None, None, None, AS_OF)],
        TELEMETRY)
    assert reports.site_latest_readings(tel, fact, "s1").count() == 1
    assert reports.site_latest_readings_fan_out(tel, fact, "s1").count() == 3


def test_latest_reading_per_asset_matches_single_asset(spark):
    t0 = AS_OF - timedelta(hours=3)
    tel = spark.createDataFrame(
        [(str(i), None, None, None, a, Decimal(i), None, None, None, None, None,
          t0 + timedelta(minutes=i)) for i, a in enumerate(["a", "a", "b", "a", "b"])], TELEMETRY)
    every = {r.asset_id: r.temperature for r in reports.asset_latest_reading_all(tel).collect()}
    assert every == {"a": Decimal(3), "b": Decimal(4)}
    assert reports.asset_health(tel, "a").first().temperature == Decimal(3)
    assert reports.asset_health(tel, "zzz").count() == 0


def test_hour_key(spark):
    row = spark.range(1).select(hour_key(F.lit("2026-03-04"), F.lit(15)).alias("k")).first()
    assert row.k == 202603041500


@pytest.mark.parametrize("exact", [3, 40])
def test_approx_distinct_within_bound(spark, exact):
    fact = energy(spark, [("2026-03-01", "s1", f"a{i}", 1) for i in range(exact)])
    row = reports.site_active_assets_approx(fact).first()
    assert abs(row.approx_active_assets - exact) <= max(1, 0.05 * exact)


def test_reporting_gaps_exact_with_a_hot_asset(spark):
    t0 = datetime(2026, 3, 1, 0, 0, 0)
    minutes = [0, 5, 10, 370, 371, 731, 1500, 1501]  # gaps of 360 (not > 6 h), 360, 769 minutes
    rows = [(f"h{i}", None, None, None, "hot", None, None, None, None, None, None,
             t0 + timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows += [(f"h{i}x", None, None, None, "hot", None, None, None, None, None, None,
              t0 + timedelta(minutes=m)) for i, m in enumerate(minutes)]  # repeated readings
    rows += [("c1", None, None, None, "cold", None, None, None, None, None, None, t0),
             ("c2", None, None, None, "cold", None, None, None, None, None, None,
              t0 + timedelta(hours=6, microseconds=1)),
             ("n1", None, None, None, None, None, None, None, None, None, None, t0)]
    got = sorted((r.asset_id, r.gap_start, r.gap_end) for r in
                 reports.asset_reporting_gaps(spark.createDataFrame(rows, TELEMETRY), 6).collect())
    assert got == [("cold", t0, t0 + timedelta(hours=6, microseconds=1)),
                   ("hot", t0 + timedelta(minutes=731), t0 + timedelta(minutes=1500))]


def test_fault_reading_context_as_of(spark):
    t0 = datetime(2026, 3, 1, 0, 0, 0)

    def tel(i, asset, seconds, temp):
        return (f"r{i}", None, None, None, asset, Decimal(temp), None, None, None, None, None,
                t0 + timedelta(seconds=seconds))

    readings = spark.createDataFrame(
        [tel(1, "a", 10, 1), tel(2, "a", 50, 2), tel(3, "a", 70, 3), tel(4, "a", 400, 4),
         tel(5, "b", 100, 9)], TELEMETRY)

    def ev(i, asset, seconds, kind="Fault"):
        return (f"e{i}", None, asset, kind, "High", "", t0 + timedelta(seconds=seconds))

    events = spark.createDataFrame(
        [ev(1, "a", 5), ev(2, "a", 50), ev(3, "a", 65), ev(4, "a", 300), ev(5, "a", 401),
         ev(6, "b", 30), ev(7, "a", 60, "Alarm"), ev(8, None, 60)], EVENT)
    got = {r.event_id: r.temperature for r in
           reports.fault_reading_context(events, readings).collect()}
    assert got == {"e1": None, "e2": Decimal(2), "e3": Decimal(2), "e4": Decimal(3),
                   "e5": Decimal(4), "e6": None}


def test_energy_by_asset_type_counts_each_asset_once(spark):
    fact = energy(spark, [("2026-03-01", "s1", "a", 1), ("2026-03-02", "s1", "a", 2),
                          ("2026-03-01", "s1", "b", 4), ("2026-03-01", "s1", "c", 8)])
    dim = spark.createDataFrame([("a", "Pump"), ("b", "Pump")], "asset_id string, asset_type string")
    got = {r.asset_type: (r.total_energy, r.assets)
           for r in reports.site_energy_by_asset_type(fact, dim).collect()}
    assert got == {"Pump": (Decimal("7.00"), 2), None: (Decimal("8.00"), 1)}
