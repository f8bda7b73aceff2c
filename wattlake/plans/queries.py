"""Ready-made jobs and reports, each a function of (spark, data_dir).

``data_dir`` holds the raw tables as parquet: telemetry_log, event_log,
metadata_log (topic logs) and the placements and sites registers.  Report
functions read a lakehouse built once per process and input folder (see
``lakehouse_for``), or the stored tables if ``data_dir`` is the root of a
lakehouse that ``versions.rebuild_lakehouse`` wrote; pipeline functions run their
own job against the layer below and return the table they wrote.  Parameters
follow the platform's defaults: the reporting clock ``AS_OF``, the dashboard's
site and asset.
"""

from __future__ import annotations

import threading
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import bronze as bronze_ops
from wattlake.operators import gold as gold_ops
from wattlake.operators import (
    deliveries, durations, forecasts, hierarchy, incidents, quality, registers, reports,
)
from wattlake.operators import warehouse as wh
from wattlake.operators.constraints import constraint_audit
from wattlake.plans import versions
from wattlake.plans.lakehouse import Lakehouse, build_lakehouse
from wattlake.schemas import DEFAULT_AS_OF, EVENT_BODY, METADATA_BODY, TELEMETRY_BODY
from wattlake.session import fresh_folder, pin_utc
from wattlake.sources.logs import read_topic_log, table_path

AS_OF = DEFAULT_AS_OF
FORECAST_FROM = datetime(2026, 3, 22, tzinfo=timezone.utc)
SITE_ID = "site-001"
ASSET_ID = "asset-0000001"

TOPICS = {"telemetry_log": TELEMETRY_BODY, "event_log": EVENT_BODY, "metadata_log": METADATA_BODY}

_lakes: dict[str, tuple[tuple[str, ...], Lakehouse]] = {}
RAW_TABLES = ["telemetry_log", "event_log", "metadata_log", "placements", "sites"]
_lakes_lock = threading.Lock()


def lakehouse_for(spark: SparkSession, data_dir: str, build_all: bool = False) -> Lakehouse:
    """The lakehouse of ``data_dir`` in this process.

    Each table is built the first time a job reads it, together with the
    tables it depends on, and reused until an input table gets new files; ``build_all`` runs the whole
    pipeline at once.  Of a stored lakehouse, this is the newest version.
    """
    pin_utc(spark)
    key = data_dir.rstrip("/")
    stored = versions.stored_lakehouse(spark, key)
    if stored:
        return stored
    # New files in any raw table mean a new lakehouse.
    files = tuple(sorted(f for name in RAW_TABLES
                         for f in spark.read.parquet(table_path(key, name)).inputFiles()))
    with _lakes_lock:
        seen, lake = _lakes.get(key, (None, None))
        lake = lake if seen == files else None
        if lake is None:
            root = fresh_folder(spark, "lakehouse")
            if build_all:
                lake = build_lakehouse(spark, key, root, AS_OF)
                lake.on_demand = True
            else:
                lake = Lakehouse(spark, root, key, AS_OF, on_demand=True)
            _lakes[key] = files, lake
        lake.spark = spark
        return lake


def _scratch(spark: SparkSession, data_dir: str, job: str) -> Lakehouse:
    """An empty lakehouse for one job's outputs, reading the same raw inputs."""
    pin_utc(spark)
    return Lakehouse(spark, fresh_folder(spark, job), data_dir.rstrip("/"), AS_OF)


# ------------------------------------------------------------- pipeline jobs

def backfill_bronze(lake: Lakehouse) -> DataFrame:
    """Replace the bronze table with the whole telemetry log, decoded exactly
    as the bronze stream decodes it; running it again gives the same table."""
    lake.write("bronze", bronze_ops.bronze_rows(lake.raw("telemetry_log")))
    return bronze_ops.bronze_view(lake.table("bronze"))


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the whole telemetry log into bronze."""
    return backfill_bronze(_scratch(spark, data_dir, "bronze-backfill"))


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry messages bronze marks invalid, with why."""
    pin_utc(spark)
    lake = _scratch(spark, data_dir, "rejects")
    return bronze_ops.bronze_rejects(lake.raw("telemetry_log"))


def gold_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the three gold tables from all of silver; returns hourly energy."""
    source = lakehouse_for(spark, data_dir)
    silver = source.table("silver")
    out = _scratch(spark, data_dir, "gold")
    out.write("gold/daily_utilization", gold_ops.daily_utilization(silver, AS_OF))
    out.write("gold/avg_environment", gold_ops.avg_environment(silver, AS_OF))
    return out.write("gold/hourly_energy", gold_ops.hourly_energy(silver, AS_OF))


def gold_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute gold daily utilization from all of silver."""
    silver = lakehouse_for(spark, data_dir).table("silver")
    out = _scratch(spark, data_dir, "gold")
    return out.write("gold/daily_utilization", gold_ops.daily_utilization(silver, AS_OF))


def gold_avg_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute gold hourly environment means from all of silver."""
    silver = lakehouse_for(spark, data_dir).table("silver")
    out = _scratch(spark, data_dir, "gold")
    return out.write("gold/avg_environment", gold_ops.avg_environment(silver, AS_OF))


def fact_energy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gold hourly energy into fact_energy; a rerun replaces it."""
    hourly = lakehouse_for(spark, data_dir).table("gold/hourly_energy")
    out = _scratch(spark, data_dir, "fact-energy")
    return out.write("fact_energy", wh.fact_energy(hourly, AS_OF))


def fact_telemetry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every timed silver reading into fact_telemetry."""
    silver = lakehouse_for(spark, data_dir).table("silver")
    out = _scratch(spark, data_dir, "fact-telemetry")
    return out.write("fact_telemetry", wh.fact_telemetry(silver))


def fact_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first arrival of every event id into fact_event."""
    out = _scratch(spark, data_dir, "fact-event")
    return out.write("fact_event", wh.fact_event(out.raw("event_log")))


def dim_site_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dim_site from the placement and site registers."""
    out = _scratch(spark, data_dir, "dim-site")
    return out.write("dim_site", wh.dim_site(out.raw("placements"), out.raw("sites"), AS_OF))


def dim_building_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dim_building from the placement register."""
    out = _scratch(spark, data_dir, "dim-building")
    return out.write("dim_building", wh.dim_building(out.raw("placements"), AS_OF))


def dim_asset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dim_asset from the newest metadata message per asset."""
    out = _scratch(spark, data_dir, "dim-asset")
    return out.write("dim_asset", wh.dim_asset(out.raw("metadata_log"), out.raw("placements"),
                                               AS_OF))


def dim_time_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed minute of readings and events, plus minute 0 of each hour."""
    source = lakehouse_for(spark, data_dir)
    events = wh.event_rows(wh.first_events(wh.decode_events(source.raw("event_log"))))
    out = _scratch(spark, data_dir, "dim-time")
    return out.write("dim_time", wh.dim_time(source.table("silver"), events))


def hierarchy_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored graph; returns its vertices."""
    source = lakehouse_for(spark, data_dir)
    placements = source.raw("placements")
    out = _scratch(spark, data_dir, "graph")
    hierarchy.rebuild_graph(placements, source.table("dim_asset"), out.path("graph"))
    return out.table("graph/vertices")


def hierarchy_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """CONTAINS edges of the site, building and asset hierarchy."""
    pin_utc(spark)
    return hierarchy.hierarchy_edges(_scratch(spark, data_dir, "graph").raw("placements"))


def hierarchy_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hierarchy vertex with each ancestor and its depth."""
    pin_utc(spark)
    return hierarchy.hierarchy_ancestors(_scratch(spark, data_dir, "graph").raw("placements"))


def hierarchy_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy of every vertex and everything it contains."""
    lake = lakehouse_for(spark, data_dir)
    return hierarchy.hierarchy_energy_rollup(lake.raw("placements"), lake.table("dim_asset"),
                                             lake.table("fact_energy"))


def telemetry_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven telemetry rules over every bronze row."""
    bronze = lakehouse_for(spark, data_dir).table("bronze")
    return quality.quality_report(bronze)


def lakehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store every table in one run; returns their sizes."""
    pin_utc(spark)
    lake = versions.rebuild_lakehouse(spark, data_dir, fresh_folder(spark, "stored-lakehouse"), AS_OF)
    return versions.table_sizes(lake)


def constraint_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, unique, not-null and foreign-key violations of the star schema."""
    return constraint_audit(lakehouse_for(spark, data_dir).star())


# ------------------------------------------------------------- reports

def _star(spark: SparkSession, data_dir: str):
    return lakehouse_for(spark, data_dir).star()


def top_assets_by_energy(spark, data_dir):
    """Top ten assets by all-time energy."""
    return reports.top_assets_by_energy(_star(spark, data_dir)["fact_energy"], k=10)


def site_avg_daily_energy(spark, data_dir):
    """Mean daily energy per site over the days with energy rows."""
    s = _star(spark, data_dir)
    return reports.site_avg_daily_energy(s["fact_energy"], s["dim_time"])


def frequent_fault_assets(spark, data_dir, as_of=AS_OF):
    """Assets with more than ten Fault events ingested in the last 30 days."""
    events = lakehouse_for(spark, data_dir).ingested_since("fact_event", as_of, timedelta(days=30))
    return reports.frequent_fault_assets(events, as_of, 30, 10)


def silent_assets(spark, data_dir, as_of=AS_OF):
    """Known assets with no reading ingested in the last 24 hours."""
    lake = lakehouse_for(spark, data_dir)
    readings = lake.ingested_since("fact_telemetry", as_of, timedelta(hours=24))
    return reports.silent_assets(lake.table("dim_asset"), readings, as_of, 24)


def silent_assets_by_site(spark, data_dir, as_of=AS_OF):
    """Silent assets with the building and site they are placed in."""
    s = _star(spark, data_dir)
    silent = silent_assets(spark, data_dir, as_of)
    return reports.silent_assets_by_site(silent, s["dim_asset"].join(s["dim_building"], "building_id"))


def building_hourly_utilization(spark, data_dir):
    """Readings per building and ingestion hour."""
    return reports.building_hourly_utilization(_star(spark, data_dir)["fact_telemetry"])


def site_energy_spikes(spark, data_dir):
    """Site-days whose energy rose more than 20% over the previous observed day."""
    s = _star(spark, data_dir)
    return reports.site_energy_spikes(s["fact_energy"], s["dim_time"], 0.2)


def site_daily_energy(spark, data_dir, site_id=SITE_ID):
    """Daily energy of the dashboard's site, newest first."""
    s = _star(spark, data_dir)
    return reports.site_daily_energy(s["fact_energy"], s["dim_time"], site_id, descending=True)


def site_daily_energy_all_sites(spark, data_dir):
    """Daily energy of every site."""
    s = _star(spark, data_dir)
    return reports.site_daily_energy_all_sites(s["fact_energy"], s["dim_time"])


def asset_health(spark, data_dir, asset_id=ASSET_ID):
    """The latest-ingested reading of the dashboard's asset."""
    return reports.asset_health(_star(spark, data_dir)["fact_telemetry"], asset_id)


def asset_latest_reading_all(spark, data_dir):
    """The latest-ingested reading of every asset."""
    return reports.asset_latest_reading_all(_star(spark, data_dir)["fact_telemetry"])


def site_assets(spark, data_dir, site_id=SITE_ID):
    """Assets of the dashboard's site, through their buildings."""
    s = _star(spark, data_dir)
    return reports.site_assets(s["dim_asset"], s["dim_building"], site_id)


def site_assets_all(spark, data_dir):
    """Every placed asset with its building and site."""
    s = _star(spark, data_dir)
    return reports.site_assets_all(s["dim_asset"], s["dim_building"])


def site_total_energy(spark, data_dir, site_id=SITE_ID):
    """All-time energy of the dashboard's site."""
    return reports.site_total_energy(_star(spark, data_dir)["fact_energy"], site_id)


def site_active_assets(spark, data_dir, site_id=SITE_ID):
    """Distinct assets with energy rows at the dashboard's site."""
    return reports.site_active_assets(_star(spark, data_dir)["fact_energy"], site_id)


def site_active_assets_approx(spark, data_dir):
    """Estimated distinct active assets of every site."""
    return reports.site_active_assets_approx(_star(spark, data_dir)["fact_energy"])


def site_high_severity_count(spark, data_dir, site_id=SITE_ID):
    """High-severity events raised by the dashboard site's assets."""
    s = _star(spark, data_dir)
    return reports.site_high_severity_count(s["fact_event"], s["fact_energy"], site_id)


def site_event_distribution(spark, data_dir, site_id=SITE_ID):
    """Events by type and severity for the dashboard site's assets."""
    s = _star(spark, data_dir)
    return reports.site_event_distribution(s["fact_event"], s["fact_energy"], site_id)


def site_event_distribution_all_sites(spark, data_dir):
    """Events by type and severity for every site's assets."""
    s = _star(spark, data_dir)
    return reports.site_event_distribution_all_sites(s["fact_event"], s["fact_energy"])


def site_latest_readings(spark, data_dir, site_id=SITE_ID):
    """The ten latest readings among the dashboard site's assets."""
    s = _star(spark, data_dir)
    return reports.site_latest_readings(s["fact_telemetry"], s["fact_energy"], site_id, 10)


def site_latest_readings_fan_out(spark, data_dir, site_id=SITE_ID):
    """The dashboard's literal join: latest readings repeated per energy row."""
    s = _star(spark, data_dir)
    return reports.site_latest_readings_fan_out(s["fact_telemetry"], s["fact_energy"],
                                                site_id, 10)


def asset_reporting_gaps(spark, data_dir):
    """Gaps of more than six hours between an asset's consecutive readings."""
    return reports.asset_reporting_gaps(_star(spark, data_dir)["fact_telemetry"], hours=6)


def fault_reading_context(spark, data_dir):
    """Each Fault event with its asset's last reading before it."""
    s = _star(spark, data_dir)
    return reports.fault_reading_context(s["fact_event"], s["fact_telemetry"])


def site_energy_by_asset_type(spark, data_dir):
    """Energy per site and asset type."""
    s = _star(spark, data_dir)
    return reports.site_energy_by_asset_type(s["fact_energy"], s["dim_asset"])


def site_hourly_load_profile(spark, data_dir):
    """Mean energy per site and hour of day."""
    s = _star(spark, data_dir)
    return reports.site_hourly_load_profile(s["fact_energy"], s["dim_time"])


def site_energy_overview(spark, data_dir):
    """Total energy, active assets and High-severity events of every site."""
    s = _star(spark, data_dir)
    return reports.site_energy_overview(s["fact_energy"], s["fact_event"])


def metered_energy_hourly(spark, data_dir):
    """Energy per asset and hour from power held over elapsed time."""
    return durations.metered_energy_hourly(lakehouse_for(spark, data_dir).table("silver"))


def asset_reliability(spark, data_dir):
    """Failures, repair time and time between failures of every asset."""
    return durations.asset_reliability(lakehouse_for(spark, data_dir).table("silver"))


def dim_asset_history(spark, data_dir):
    """Every version of every asset's description, with its period."""
    out = _scratch(spark, data_dir, "dim-asset-history")
    return out.write("dim_asset_history", registers.dim_asset_history(out.raw("metadata_log")))


def asset_register_reconciliation(spark, data_dir):
    """Every asset id in use and the registered asset it stands for."""
    lake = lakehouse_for(spark, data_dir)
    s = lake.star()
    return registers.asset_register_reconciliation(lake.raw("placements"), s["dim_asset"], s["fact_telemetry"],
                                                   s["fact_event"])


def asset_fault_forecast(spark, data_dir, cutoff=FORECAST_FROM):
    """Probability of every asset to raise a Fault event within seven days."""
    s = _star(spark, data_dir)
    return forecasts.asset_fault_forecast(s["dim_asset"], s["fact_event"], s["fact_telemetry"], cutoff)


def site_energy_forecast(spark, data_dir, cutoff=FORECAST_FROM):
    """Daily energy expected of every site for seven days."""
    return forecasts.site_energy_forecast(lakehouse_for(spark, data_dir).table("silver"), cutoff)


def _topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    pin_utc(spark)
    return {topic: read_topic_log(spark, table_path(data_dir, topic)) for topic in TOPICS}


def topic_delivery_audit(spark, data_dir):
    """Lost, replayed and re-sent messages of every topic partition."""
    return deliveries.topic_delivery_audit(_topics(spark, data_dir))


def message_field_profile(spark, data_dir):
    """Fields and JSON types found in the message bodies of every topic."""
    logs = _topics(spark, data_dir)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return deliveries.message_field_profile(
        {topic: (log, [f.split()[0] for f in TOPICS[topic].split(", ")]) for topic, log in logs.items()})


def building_incidents(spark, data_dir):
    """A building's events that follow each other within half an hour, as incidents."""
    lake = lakehouse_for(spark, data_dir)
    events = wh.event_rows(wh.first_events(wh.decode_events(lake.raw("event_log"))))
    return incidents.building_incidents(events, lake.raw("placements"))


def asset_fault_rate_by_mode(spark, data_dir, as_of=AS_OF):
    """Fault events per 1,000 readings of every asset and operating mode."""
    s = _star(spark, data_dir)
    return incidents.asset_fault_rate_by_mode(s["fact_event"], s["fact_telemetry"], as_of)
