"""Gold aggregates kept current from the silver stream.

The aggregations carry no watermark on purpose: a reading however late must
update the hour it belongs to, so no state is ever dropped.  State grows
with the number of groups (asset-hours, asset-days, site-hours), not with the
number of readings.  Results go to an upsert changelog (see ``changelog``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattlake.operators import gold, quality
from wattlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from wattlake.sources.batches import stream_batches
from wattlake.streaming.changelog import read_latest, start_upsert_stream

AGGREGATES = {
    "hourly_energy": (gold.hourly_energy_values, gold.HOURLY_KEYS,
                      ["total_energy_kwh", "avg_power_kw"]),
    "daily_utilization": (gold.daily_utilization_values, gold.DAILY_KEYS, ["reading_count"]),
    "avg_environment": (gold.avg_environment_values, gold.ENVIRONMENT_KEYS,
                        ["avg_temp_c", "avg_humidity_pct", "avg_pressure_hpa"]),
}


def start_gold_aggregate(spark: SparkSession, name: str, silver_path: str, out_path: str,
                         checkpoint: str, trigger: str | None = "30 seconds",
                         available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one gold aggregate current from the silver table's stream."""
    build, _, _ = AGGREGATES[name]
    silver = stream_batches(spark, silver_path, SILVER_SCHEMA, max_files_per_trigger)
    return start_upsert_stream(build(silver), out_path, checkpoint, trigger=trigger,
                               available_now=available_now, query_name=f"gold_{name}")


def read_gold_aggregate(spark: SparkSession, name: str, out_path: str) -> DataFrame:
    _, keys, values = AGGREGATES[name]
    return read_latest(spark, out_path, keys, values)


def start_quality_counts(spark: SparkSession, bronze_path: str, out_path: str,
                         checkpoint: str, trigger: str | None = "10 seconds",
                         available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running totals of the telemetry rule counters over the bronze stream.

    The state is a single row of counters; each batch rewrites the counter
    table with the new totals.
    """
    bronze = stream_batches(spark, bronze_path, BRONZE_SCHEMA, max_files_per_trigger)
    # Zero counters until the first micro-batch replaces them.
    quality.rule_counts(spark.createDataFrame([], BRONZE_SCHEMA)).write.mode(
        "ignore").parquet(out_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (quality.rule_counts(bronze).writeStream.outputMode("complete")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
              .queryName("quality_counts"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger)
    return writer.start()


def read_quality_report(spark: SparkSession, out_path: str) -> DataFrame:
    return quality.report_from_counts(spark.read.parquet(out_path))
