"""Events in context: incidents of a building, and faults by operating mode."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.reports import CONTEXT_COLUMNS, fault_reading_context, trailing_filter


def building_incidents(events: DataFrame, placements: DataFrame, minutes: int = 30) -> DataFrame:
    """Events of one building that follow each other within ``minutes``, as one incident.

    ``events`` has event_id, event_time, asset_id and severity.  Returns
    building_id, started_at, ended_at, events, assets (distinct), first_asset_id
    and highest_severity (High, Medium or Low, or null).
    """
    places = placements.select("building_id", "asset_id").distinct()
    rank = F.expr("CASE severity WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END")
    # An event that comes exactly ``minutes`` later still joins the session.
    gap = F.session_window("event_time", f"{minutes} minutes")
    return (events.where("event_time IS NOT NULL").join(places, "asset_id").groupBy("building_id", gap)
            .agg(F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
                 F.count("*").alias("events"), F.size(F.collect_set("asset_id")).cast("long").alias("assets"),
                 F.min_by("asset_id", F.struct("event_time", "event_id")).alias("first_asset_id"),
                 F.max(rank).alias("rank"))
            .select("building_id", "started_at", "ended_at", "events", "assets", "first_asset_id",
                    F.expr("array(NULL, 'Low', 'Medium', 'High')[rank]").alias("highest_severity")))


def asset_fault_rate_by_mode(fact_event: DataFrame, fact_telemetry: DataFrame, as_of: datetime,
                             days: int = 30) -> DataFrame:
    """Fault events per 1,000 readings of every asset and operating mode.

    An event counts for the mode of its asset's latest reading before it, of any
    age.  Returns asset_id, operating_mode, readings, fault_events, fault_rate
    and mode_fault_rate (that of all assets in the mode).
    """
    # One reading per asset and moment; of several modes the first by code point.
    modes = (fact_telemetry.groupBy("asset_id", "ingestion_timestamp")
             .agg(F.min("operating_mode").alias("operating_mode"))
             .withColumns({c: F.lit(None).cast("double") for c in CONTEXT_COLUMNS if c != "operating_mode"}))
    recent = trailing_filter(fact_event, "ingestion_timestamp", as_of, timedelta(days=days))
    faults = (fault_reading_context(recent, modes).groupBy("asset_id", "operating_mode")
              .agg(F.lit(0).cast("long").alias("readings"), F.count("*").alias("fault_events")))
    readings = (trailing_filter(fact_telemetry, "ingestion_timestamp", as_of, timedelta(days=days))
                .where("asset_id IS NOT NULL").groupBy("asset_id", "operating_mode")
                .agg(F.count("*").alias("readings"), F.lit(0).cast("long").alias("fault_events")))
    counts = (readings.unionByName(faults).groupBy("asset_id", "operating_mode")
              .agg(F.sum("readings").alias("readings"), F.sum("fault_events").alias("fault_events")))
    rate = F.try_divide(F.sum("fault_events") * 1000.0, F.sum("readings"))
    of_mode = counts.groupBy(F.col("operating_mode").alias("mode")).agg(rate.alias("mode_fault_rate"))
    return (counts.join(of_mode, F.col("operating_mode").eqNullSafe(F.col("mode")))
            .select("asset_id", "operating_mode", "readings", "fault_events",
                    F.try_divide(F.col("fault_events") * 1000.0, "readings").alias("fault_rate"), "mode_fault_rate"))
