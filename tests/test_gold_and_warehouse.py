import json
import math
from datetime import datetime
from decimal import Decimal

from tests.conftest import log_frame
from wattlake.operators import gold
from wattlake.operators import warehouse as wh
from wattlake.operators.bronze import bronze_rows
from wattlake.operators.silver import silver_rows

AS_OF = datetime(2026, 3, 28, 12, 0, 0)


def reading(ts, asset="asset-1", power=100.0, **over):
    body = {"timestamp": ts, "site_id": "site-001", "building_id": "bldg-1", "asset_id": asset,
            "temperature": 20.0, "humidity": 40.0, "pressure": 1013.25, "vibration": 1.0,
            "power_consumption": power, "operating_mode": "Normal"}
    body.update(over)
    return json.dumps(body)


def silver_of(spark, bodies):
    return silver_rows(bronze_rows(log_frame(spark, bodies)))


def test_hourly_energy_sums_exactly_and_counts_repeats(spark):
    bodies = [reading("2026-03-01T10:05:00Z", power=100.0)] * 2 + \
             [reading("2026-03-01T10:35:00Z", power=10.0), reading("bad", power=1.0)]
    rows = {(r.date, r.hour): r for r in
            gold.hourly_energy(silver_of(spark, bodies), AS_OF).collect()}
    assert rows[("2026-03-01", 10)].total_energy_kwh == 0.21
    assert rows[("2026-03-01", 10)].avg_power_kw == 0.07
    assert rows[(None, None)].total_energy_kwh == 0.0


def test_nan_power_makes_the_group_nan(spark):
    body = reading("2026-03-01T10:05:00Z").replace('"power_consumption": 100.0',
                                                   '"power_consumption": NaN')
    row = gold.hourly_energy(silver_of(spark, [body, reading("2026-03-01T10:06:00Z")]),
                             AS_OF).first()
    assert math.isnan(row.total_energy_kwh) and math.isnan(row.avg_power_kw)


def test_daily_utilization_counts_every_reading(spark):
    bodies = [reading("2026-03-01T10:05:00Z", operating_mode="Unknown", power=None),
              reading("2026-03-01T23:05:00Z")]
    rows = gold.daily_utilization(silver_of(spark, bodies), AS_OF).collect()
    assert [(r.date, r.reading_count) for r in rows] == [("2026-03-01", 2)]


def test_fact_telemetry_decimals_and_keys(spark):
    bodies = [reading("2026-03-01T10:05:30Z", pressure=1013.25, temperature=1000.0)]
    row = wh.fact_telemetry(silver_of(spark, bodies)).first()
    assert row.time_id == 202603011005 and row.pressure == Decimal("1013.25")
    assert row.temperature is None and row.telemetry_id == "0-0"


def test_fact_energy_keys_are_stable_and_unique(spark):
    bodies = [reading("2026-03-04T15:10:00Z", asset=a) for a in ("a", "b", "")]
    hourly = gold.hourly_energy(silver_of(spark, bodies), AS_OF)
    first = {r.asset_id: r for r in wh.fact_energy(hourly, AS_OF).collect()}
    again = {r.asset_id: r.energy_id for r in wh.fact_energy(hourly, AS_OF).collect()}
    assert {r.time_id for r in first.values()} == {202603041500}
    assert len({r.energy_id for r in first.values()}) == 3
    assert again == {k: r.energy_id for k, r in first.items()}


def test_first_event_wins_and_newest_metadata_wins(spark):
    events = [json.dumps({"event_id": "e1", "timestamp": "2026-03-01T10:00:00Z",
                          "asset_id": "a", "event_type": t, "severity": "High", "message": "m"})
              for t in ("Fault", "Alarm")] + ['{"event_id": null}', "{trunc"]
    rows = wh.fact_event(log_frame(spark, events)).collect()
    assert [(r.event_id, r.event_type, r.time_id) for r in rows] == [("e1", "Fault", 202603011000)]
    meta = [json.dumps({"asset_id": "a", "asset_type": t, "installation_date": d})
            for t, d in (("AHU", "2020-01-05"), ("Pump", "2020/01/05"))]
    placements = spark.createDataFrame([("s1", "b1", "a"), ("s1", "b1", "a")],
                                       "site_id string, building_id string, asset_id string")
    dim = wh.dim_asset(log_frame(spark, meta), placements, AS_OF).collect()
    assert [(r.asset_type, r.installation_date, r.building_id) for r in dim] == \
        [("Pump", None, "b1")]


def test_dim_time_has_minutes_and_hour_starts(spark):
    silver = silver_of(spark, [reading("2026-03-01T10:05:30Z"), reading("2026-03-01T10:05:59Z")])
    events = wh.event_rows(wh.first_events(wh.decode_events(log_frame(spark, [json.dumps(
        {"event_id": "e", "timestamp": "2026-03-01T11:59:00+01:00"})]))))
    ids = sorted(r.time_id for r in wh.dim_time(silver, events).collect())
    assert ids == [202603011000, 202603011005, 202603011059]


def test_dim_time_merge_adds_only_missing_minutes(spark, scratch):
    from pyspark.sql import functions as F

    from wattlake.plans.lakehouse import Lakehouse
    from wattlake.streaming.refresh import append_new_times

    def times(*texts):
        return spark.createDataFrame([(t,) for t in texts], "s string").select(
            F.to_timestamp("s").alias("t"))

    lake = Lakehouse(spark, scratch, scratch, AS_OF)
    append_new_times(lake, times("2026-03-01 10:05:30"))
    first = {r.time_id for r in lake.table("dim_time").collect()}
    assert first == {202603011000, 202603011005}
    for _ in range(2):
        append_new_times(lake, times("2026-03-01 10:05:59", "2026-03-01 11:30:00"))
    rows = lake.table("dim_time").collect()
    assert sorted(r.time_id for r in rows) == [202603011000, 202603011005, 202603011100,
                                               202603011130]
