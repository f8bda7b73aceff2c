"""Hand-computed cases of the figures over time and of the asset registers."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.conftest import log_frame
from wattlake.operators import durations, registers
from wattlake.operators.warehouse import dim_asset

MIDNIGHT = datetime(2026, 3, 2)


def silver(spark, rows):
    """Rows of asset, minutes after midnight, watts and mode."""
    return spark.createDataFrame(
        [(a, None if m is None else MIDNIGHT + timedelta(minutes=m), float(w) if w is not None else None, mode)
         for a, m, w, mode in rows],
        "asset_id string, event_time timestamp, power_consumption double, operating_mode string")


def hours(frame):
    return {(r.asset_id, (r.hour - MIDNIGHT) // timedelta(hours=1)): (float(r.covered_seconds), pytest.approx(r.energy_kwh))
            for r in frame.collect()}


@pytest.mark.parametrize("step", [5, 30, 60, 180])
def test_steady_power_gives_the_same_energy_however_often_it_is_read(spark, step):
    rows = [("a", m, 500, None) for m in range(-120, 361, step)]
    found = hours(durations.metered_energy_hourly(silver(spark, rows * 2)))  # every message sent twice
    assert {h: found["a", h] for h in range(-2, 4)} == {h: (3600.0, 0.5) for h in range(-2, 4)}


def test_energy_is_split_at_hours_and_stops_at_gaps(spark):
    rows = [("a", 30, 1000, None), ("a", 90, 100, None), ("a", 90, 300, None), ("a", 450, 7, None), ("a", 811, 7, None),
            ("b", 0, 5, None), ("c", None, 5, None), ("a", 100, float("nan"), None), ("a", 101, None, None)]
    found = hours(durations.metered_energy_hourly(silver(spark, rows)))
    assert found == {("a", 0): (1800.0, 0.5), ("a", 1): (3600.0, 0.5 + 0.1), **{("a", h): (3600.0, 0.2) for h in range(2, 7)},
                     ("a", 7): (1800.0, 0.1)}


def test_reliability_of_down_and_up_runs(spark):
    fault, ok = "Fault", "Normal"
    rows = [("a", -60, None, ok), ("a", 0, None, fault), ("a", 30, None, fault), ("a", 60, None, ok), ("a", 60, None, "FAULT"),
            ("a", 3000, None, ok), ("a", 3000, None, fault), ("a", 3060, None, ok), ("a", 3061, None, None),
            ("b", 5, None, fault), ("c", 5, None, ok), ("c", 65, None, ok), ("d", 1, None, None)]
    found = {r.asset_id: tuple(r)[1:] for r in durations.asset_reliability(silver(spark, rows * 2)).collect()}
    assert found == {
        "a": (2, Decimal(7200), Decimal(3000 * 60), 1.0, 25.0, 50 / 52),
        "b": (1, Decimal(0), Decimal(0), 0.0, 0.0, None),
        "c": (0, Decimal(0), Decimal(3600), None, None, 1.0)}


def test_descriptions_are_kept_with_their_periods(spark):
    def sent(day, offset, **fields):
        return log_frame(spark, [json.dumps({"asset_id": "a", **fields})], start=datetime(2026, 3, day), first_offset=offset)

    log = (sent(1, 0, asset_type="Pump").union(sent(1, 0, asset_type="Pump"))  # a replayed copy
           .union(sent(2, 1, asset_type="Pump", installation_date="unknown"))  # no difference
           .union(sent(3, 2, asset_type="AHU")).union(sent(3, 3, asset_type="Chiller"))  # the later offset counts
           .union(sent(5, 4, asset_type="Pump", installation_date="2020-02-29")))
    rows = sorted(map(tuple, registers.dim_asset_history(log).collect()))
    day = [datetime(2026, 3, d) for d in range(6)[1:]]
    assert rows == [("a", 1, None, "Pump", None, None, day[0], day[2], False),
                    ("a", 2, None, "Chiller", None, None, day[2], day[4], False),
                    ("a", 3, None, "Pump", None, date(2020, 2, 29), day[4], None, True)]


def test_current_versions_are_those_of_dim_asset(spark, data_root):
    folder = f"{data_root}/sf0.01"
    log, placements = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("metadata_log", "placements"))
    shared = ["asset_id", *registers.DESCRIPTION]
    history = registers.dim_asset_history(log)
    current = history.where("is_current").select(shared).collect()
    assert sorted(map(repr, current)) == sorted(map(repr, dim_asset(log, placements, MIDNIGHT).select(shared).collect()))
    assert history.count() > len(current)


def test_ids_are_traced_to_the_only_asset_they_can_mean(spark):
    placements = spark.createDataFrame(
        [("s1", "b1", "a-1"), ("s1", "b1", "a-1"), ("s1", "b2", "x"), ("s1", "b2", "X"), ("s1", "b3", None)],
        "site_id string, building_id string, asset_id string")
    readings = spark.createDataFrame(
        [(" A-1", "s1", "b1"), (" A-1", "s2", "b1"), ("a-1", "s1", None), ("a-1", "s1", "b2"), (" x", "s9", "b9"), ("?", "s1", "b1")],
        "asset_id string, site_id string, building_id string")
    events = spark.createDataFrame([("a-1",), (None,), ("only",)], "asset_id string")
    found = registers.asset_register_reconciliation(placements, events.where("asset_id = 'only'"), readings, events)
    assert sorted(map(tuple, found.collect())) == [
        (" A-1", False, False, 2, 0, "a-1", 1), (" x", False, False, 1, 0, None, 0), ("?", False, False, 1, 0, None, 0),
        ("X", True, False, 0, 0, "X", 0), ("a-1", True, False, 2, 1, "a-1", 1), ("only", False, True, 0, 1, None, 0),
        ("x", True, False, 0, 0, "x", 0)]
