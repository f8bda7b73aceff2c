"""Physical plans: no Python UDFs or Cartesian products, filters reach the
scan, and top-k reports keep a bounded heap instead of sorting everything."""

import os
import re

import pytest

from wattlake.plans import queries


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


REPORTS = ["top_assets_by_energy", "site_energy_spikes", "site_latest_readings",
           "site_latest_readings_fan_out", "site_energy_overview", "asset_latest_reading_all",
           "silent_assets", "site_event_distribution_all_sites", "constraint_audit_report",
           "asset_reporting_gaps", "fault_reading_context"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, folder, capsys, name):
    text = plan_text(getattr(queries, name)(spark, folder), capsys)
    assert "Scan parquet" in text
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_site_filter_reaches_the_scan(spark, folder, capsys):
    text = plan_text(queries.site_total_energy(spark, folder), capsys)
    assert "PushedFilters: [IsNotNull(site_id), EqualTo(site_id,site-001)]" in text


def test_top_k_is_bounded(spark, folder, capsys):
    assert "TakeOrderedAndProject" in plan_text(queries.top_assets_by_energy(spark, folder),
                                                capsys)


def test_reports_read_only_needed_columns(spark, folder, capsys):
    text = plan_text(queries.site_total_energy(spark, folder), capsys)
    assert "ReadSchema: struct<site_id:string,energy_kwh:decimal(10,2)>" in text


def test_per_asset_picks_combine_before_the_shuffle(spark, folder, capsys):
    text = plan_text(queries.asset_latest_reading_all(spark, folder), capsys)
    assert "partial_max_by" in text
    gaps = plan_text(queries.asset_reporting_gaps(spark, folder), capsys)
    assert "partial_min" in gaps and "partial_max" in gaps


@pytest.mark.parametrize("name", ["silent_assets", "silent_assets_by_site", "frequent_fault_assets"])
def test_recent_windows_read_only_their_days(spark, folder, capsys, name):
    text = plan_text(getattr(queries, name)(spark, folder), capsys)
    assert re.search(r"PartitionFilters: \[.*ingestion_date#\d+ >= 2026-0", text)
