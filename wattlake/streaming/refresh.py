"""Gold refreshes.

``gold_refresh_cycle`` is the scheduled job: make sure the bronze and silver
streams run, recompute the three gold tables from all of silver, replace
fact_energy and add the new dim_time rows.  Every output is a deterministic
function of silver and the event log, so repeating the cycle with no new
input rewrites identical tables, and a late reading changes only its own
gold groups.  One cycle runs at a time, whichever process starts it.

``refresh_touched_dates`` recomputes only the dates a silver increment
touched, replacing those date partitions of the hourly table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import gold
from wattlake.operators import warehouse as wh
from wattlake.plans.lakehouse import (
    HOURLY_SCHEMA, SILVER_SCHEMA, Lakehouse, time_of_key,
)
from wattlake.session import shared_folder
from wattlake.sources.batches import folder_names, read_batches
from wattlake.sources.tables import overwrite_table, read_table
from wattlake.streaming.lease import sole_owner
from wattlake.streaming.medallion import MedallionPaths, ensure_streams


def append_new_times(lake: Lakehouse, times: DataFrame) -> DataFrame:
    """Add to dim_time the rows of ``minute_rows(times)`` it lacks.

    Existing rows are never rewritten; merging the same times again adds
    nothing.  The additions are computed and checkpointed before the append,
    so the job never reads the folder it is writing.
    """
    additions = wh.minute_rows(times)
    path = lake.path("dim_time")
    if not folder_names(lake.spark, path):  # the first merge creates it
        overwrite_table(additions, path)
        return lake.table("dim_time")
    existing = lake.table("dim_time")
    shared_folder(lake.spark)  # checkpoints go to the cluster's shared folder
    missing = wh.merge_dim_time(existing, additions).checkpoint()
    missing.write.mode("append").parquet(path)
    return lake.table("dim_time")


def gold_refresh_cycle(spark: SparkSession, lake: Lakehouse, paths: MedallionPaths,
                       available_now: bool = True) -> DataFrame:
    """One scheduled refresh; returns the new fact_energy table.

    Streams that another process runs are left to it.  Raises LeaseTaken if
    another refresh of the same tables is running.
    """
    with sole_owner(spark, lake.path("_refresh")):
        ensure_streams(spark, paths, available_now=available_now)
        silver = read_batches(spark, paths.silver, SILVER_SCHEMA)
        lake.write("gold/daily_utilization", gold.daily_utilization(silver, lake.as_of))
        lake.write("gold/avg_environment", gold.avg_environment(silver, lake.as_of))
        hourly = lake.write("gold/hourly_energy", gold.hourly_energy(silver, lake.as_of))
        energy = lake.write("fact_energy", wh.fact_energy(hourly, lake.as_of))
        events = wh.event_rows(wh.first_events(wh.decode_events(lake.raw("event_log"))))
        times = (silver.select(F.col("event_time").alias("t"))
                 .union(events.select(F.col("event_time").alias("t"))))
        append_new_times(lake, times)
        return energy


def refresh_touched_dates(silver: DataFrame, increment: DataFrame, hourly_path: str,
                          as_of: datetime) -> None:
    """Recompute hourly energy for every date in ``increment`` from all of
    ``silver`` and replace just those date partitions (the null date too).

    The touched dates of one increment are a handful of values, so they are
    collected to steer partition pruning of the silver scan.
    """
    dates = [r["date"] for r in increment.select("date").distinct().collect()]
    if not dates:
        return
    known = [d for d in dates if d is not None]
    keep = F.col("date").isin(known) if known else F.lit(False)
    if len(known) < len(dates):
        keep = keep | F.col("date").isNull()
    hourly = gold.hourly_energy(silver.where(keep), as_of)
    overwrite_table(hourly, hourly_path, partition_by=["date"], dynamic=True)


def read_hourly(spark: SparkSession, hourly_path: str) -> DataFrame:
    return read_table(spark, hourly_path, schema=HOURLY_SCHEMA,
                      columns=[f.name for f in HOURLY_SCHEMA.fields])


def time_rows_of_facts(fact_telemetry: DataFrame, fact_event: DataFrame) -> DataFrame:
    """Instants ``t`` of every minute key used by the two facts."""
    return (fact_telemetry.select(time_of_key().alias("t"))
            .union(fact_event.select(time_of_key().alias("t"))))
