"""Gold aggregates recomputed from silver.

* hourly energy per asset-hour: ``total_energy_kwh`` is the plain sum of the
  hour's kW samples, as the platform has always reported it.  It is not
  physical energy (it grows with the sampling rate); ``avg_power_kw`` is the
  mean sample.
* daily utilization: readings per asset-day, whatever the operating mode.
* average environment: mean temperature, humidity and pressure per site-hour,
  each reading weighing once.

Groups use event time; null keys (including the null date of an unparseable
time) form their own groups.  Repeated messages count each time.  All three
are hash aggregates with map-side partial aggregation, so a hot asset is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions import exact_mean, exact_sum
from wattlake.schemas import (
    AVG_ENVIRONMENT_COLUMNS, DAILY_UTILIZATION_COLUMNS, HOURLY_ENERGY_COLUMNS, as_utc,
)

HOURLY_KEYS = ["date", "hour", "site_id", "building_id", "asset_id"]
DAILY_KEYS = ["date", "site_id", "building_id", "asset_id"]
ENVIRONMENT_KEYS = ["date", "hour", "site_id"]


def _with_hour(silver: DataFrame) -> DataFrame:
    return silver.withColumn("hour", F.hour("event_time"))


def hourly_energy_values(silver: DataFrame) -> DataFrame:
    """Hourly energy without ``updated_at`` (shared by batch and stream)."""
    return _with_hour(silver).groupBy(*HOURLY_KEYS).agg(
        exact_sum(F.col("power_kw")).alias("total_energy_kwh"),
        exact_mean(F.col("power_kw")).alias("avg_power_kw"),
    )


def daily_utilization_values(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("reading_count"))


def avg_environment_values(silver: DataFrame) -> DataFrame:
    return _with_hour(silver).groupBy(*ENVIRONMENT_KEYS).agg(
        exact_mean(F.col("temperature_c")).alias("avg_temp_c"),
        exact_mean(F.col("humidity_pct")).alias("avg_humidity_pct"),
        exact_mean(F.col("pressure_hpa")).alias("avg_pressure_hpa"),
    )


def _stamp(df: DataFrame, as_of: datetime, columns: list[str]) -> DataFrame:
    return df.withColumn("updated_at", F.lit(as_utc(as_of))).select(*columns)


def hourly_energy(silver: DataFrame, as_of: datetime) -> DataFrame:
    return _stamp(hourly_energy_values(silver), as_of, HOURLY_ENERGY_COLUMNS)


def daily_utilization(silver: DataFrame, as_of: datetime) -> DataFrame:
    return _stamp(daily_utilization_values(silver), as_of, DAILY_UTILIZATION_COLUMNS)


def avg_environment(silver: DataFrame, as_of: datetime) -> DataFrame:
    return _stamp(avg_environment_values(silver), as_of, AVG_ENVIRONMENT_COLUMNS)
