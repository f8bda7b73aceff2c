"""Streaming jobs run to completion over a raw log folder, as functions of
(spark, data_dir).

Each run works in a fresh folder under the session's checkpoint directory.
Streams use the ``availableNow`` trigger: they process everything available
in one or more micro-batches, commit, and stop; deployed, the same start
functions run with their processing-time triggers.  A backlog is taken as one
micro-batch, so the number of batches does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators.bronze import bronze_view
from wattlake.operators.silver import silver_view
from wattlake.plans.lakehouse import Lakehouse
from wattlake.schemas import DEFAULT_AS_OF, SILVER_SCHEMA
from wattlake.sources.batches import stream_batches
from wattlake.sources.logs import table_path
from wattlake.streaming import aggregates, refresh
from wattlake.streaming.medallion import (
    MedallionPaths, ensure_streams, start_bronze_stream,
)
from wattlake.session import fresh_folder, pin_utc

AS_OF = DEFAULT_AS_OF


def _medallion(spark: SparkSession, data_dir: str, job: str) -> tuple[MedallionPaths, str]:
    pin_utc(spark)
    root = fresh_folder(spark, job)
    return MedallionPaths.under(table_path(data_dir.rstrip("/"), "telemetry_log"), root), root


def _lake(spark: SparkSession, data_dir: str, root: str) -> Lakehouse:
    return Lakehouse(spark, root, data_dir.rstrip("/"), AS_OF)


def bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the telemetry log from its first record into bronze."""
    paths, root = _medallion(spark, data_dir, "bronze-stream")
    start_bronze_stream(spark, paths, available_now=True).awaitTermination()
    return bronze_view(_lake(spark, data_dir, root).table("bronze"))


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver (both streams run from the raw log)."""
    paths, root = _medallion(spark, data_dir, "silver-stream")
    ensure_streams(spark, paths, available_now=True)
    return silver_view(_lake(spark, data_dir, root).table("silver"))


def _gold_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    paths, root = _medallion(spark, data_dir, f"gold-{name}-stream")
    ensure_streams(spark, paths, available_now=True)
    out = f"{root}/gold/{name}"
    aggregates.start_gold_aggregate(
        spark, name, paths.silver, out, f"{paths.checkpoints}/gold_{name}",
        available_now=True).awaitTermination()
    return aggregates.read_gold_aggregate(spark, name, out)


def streaming_hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_stream(spark, data_dir, "hourly_energy")


def streaming_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_stream(spark, data_dir, "daily_utilization")


def streaming_avg_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_stream(spark, data_dir, "avg_environment")


def streaming_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts kept current while bronze grows as a stream."""
    paths, root = _medallion(spark, data_dir, "quality-stream")
    start_bronze_stream(spark, paths, available_now=True).awaitTermination()
    out = f"{root}/quality_counts"
    aggregates.start_quality_counts(
        spark, paths.bronze, out, f"{paths.checkpoints}/quality", available_now=True).awaitTermination()
    return aggregates.read_quality_report(spark, out)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh hourly energy one silver increment at a time, recomputing only
    the dates each increment touched."""
    paths, root = _medallion(spark, data_dir, "gold-incremental")
    ensure_streams(spark, paths, available_now=True)
    lake = _lake(spark, data_dir, root)
    hourly_path = f"{root}/gold/hourly_energy"

    def refresh_batch(increment: DataFrame, batch_id: int) -> None:
        refresh.refresh_touched_dates(lake.table("silver"), increment, hourly_path, AS_OF)

    increments = stream_batches(spark, paths.silver, SILVER_SCHEMA)
    (increments.writeStream.foreachBatch(refresh_batch)
     .option("checkpointLocation", f"{paths.checkpoints}/gold_incremental")
     .trigger(availableNow=True).start().awaitTermination())
    return refresh.read_hourly(spark, hourly_path)


def gold_refresh_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled refresh: streams, gold, fact_energy and dim_time."""
    paths, root = _medallion(spark, data_dir, "refresh-cycle")
    lake = _lake(spark, data_dir, root)
    return refresh.gold_refresh_cycle(spark, lake, paths, available_now=True)

