"""Each batch job and report against its reference SQL, on the sf0.01 tables."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from wattlake.plans import queries, streams
from wattlake.plans.reference_sql import ORACLES

RAW_TABLES = ["telemetry_log", "event_log", "metadata_log", "placements", "sites"]
JOBS = {name: getattr(queries, name, None) or getattr(streams, name, None) for name in ORACLES}
JOBS["constraint_audit"] = queries.constraint_audit_report
JOBS = {k: v for k, v in JOBS.items() if v is not None}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    folder = os.path.join(data_root, "sf0.01")
    for table in RAW_TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con, folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, duck, name):
    con, folder = duck
    want = Counter(tuple(_norm(x) for x in r) for r in con.sql(ORACLES[name]).fetchall())
    got = Counter(tuple(_norm(x) for x in r) for r in JOBS[name](spark, folder).collect())
    assert got == want


ODD_CHECKS = ["bronze_backfill", "bronze_rejects", "gold_batch", "fact_event_load",
              "dim_asset_build", "dim_site_build", "dim_time_build", "top_assets_by_energy",
              "site_energy_spikes", "silent_assets_by_site", "telemetry_quality_check",
              "hierarchy_energy_rollup", "site_energy_overview", "asset_reporting_gaps",
              "fault_reading_context", "site_energy_by_asset_type", "constraint_audit",
              "metered_energy_hourly", "asset_reliability", "dim_asset_history", "asset_register_reconciliation",
              "topic_delivery_audit", "message_field_profile", "building_incidents", "asset_fault_rate_by_mode"]


@pytest.mark.parametrize("name", ODD_CHECKS)
def test_odd_rows_match_reference_sql(spark, data_root, name):
    """The small tables with nulls, repeated rows and repeated keys, when present."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables in the test data folder")
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for table in RAW_TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    want = Counter(tuple(_norm(x) for x in r) for r in con.sql(ORACLES[name]).fetchall())
    got = Counter(tuple(_norm(x) for x in r) for r in JOBS[name](spark, folder).collect())
    assert got == want


def test_open_keys_are_unique_and_rest_matches(spark, duck):
    con, folder = duck
    energy = queries.fact_energy_load(spark, folder)
    assert energy.select("energy_id").distinct().count() == energy.count()
    want = con.sql(ORACLES["top_assets_by_energy"].split("SELECT asset_id, CAST")[0]
                   + "SELECT time_id, site_id, building_id, asset_id, energy_kwh FROM fact_energy"
                   ).fetchall()
    got = energy.drop("energy_id", "updated_at").collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))
    telemetry = queries.fact_telemetry_load(spark, folder)
    assert telemetry.select("telemetry_id").distinct().count() == telemetry.count()


def test_approximate_active_assets_within_bound(spark, duck):
    from wattlake.plans.reference_sql import SITE_ACTIVE_ASSETS_EXACT_SQL

    con, folder = duck
    exact = dict(con.sql(SITE_ACTIVE_ASSETS_EXACT_SQL).fetchall())
    approx = {r.site_id: r.approx_active_assets
              for r in queries.site_active_assets_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    for site, n in exact.items():
        assert abs(approx[site] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("fan_out", [False, True])
def test_latest_readings_match_the_literal_join(spark, duck, fan_out):
    """Brute force: the dashboard's join, built in full, sorted and cut."""
    from pyspark.sql import functions as F

    _, folder = duck
    star = queries.lakehouse_for(spark, folder).star()
    energy = star["fact_energy"].where(F.col("site_id") == queries.SITE_ID).select("asset_id")
    if not fan_out:
        energy = energy.distinct()
    literal = (star["fact_telemetry"].join(energy, "asset_id")
               .orderBy(F.desc("ingestion_timestamp")).limit(10)
               .select("asset_id", "temperature", "humidity", "power_consumption"))
    job = queries.site_latest_readings_fan_out if fan_out else queries.site_latest_readings
    assert Counter(map(tuple, job(spark, folder).collect())) == \
        Counter(map(tuple, literal.collect()))
