"""Message and table schemas.

Message bodies are decoded with declared schemas; nothing is inferred from
data.  Table column lists fix the output order of every stored table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# Columns of a topic log as the broker delivers it (records without keys).
LOG_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# The eleven telemetry fields, decoded by exact, case-sensitive name.
TELEMETRY_BODY = (
    "timestamp STRING, site_id STRING, building_id STRING, asset_id STRING, "
    "sensor_id STRING, temperature DOUBLE, humidity DOUBLE, pressure DOUBLE, "
    "vibration DOUBLE, power_consumption DOUBLE, operating_mode STRING"
)
TELEMETRY_FIELDS = [
    "timestamp", "site_id", "building_id", "asset_id", "sensor_id", "temperature",
    "humidity", "pressure", "vibration", "power_consumption", "operating_mode",
]

EVENT_BODY = (
    "event_id STRING, timestamp STRING, asset_id STRING, event_type STRING, "
    "severity STRING, message STRING"
)
METADATA_BODY = (
    "asset_id STRING, asset_name STRING, asset_type STRING, manufacturer STRING, "
    "installation_date STRING, site_id STRING"
)

# Source coordinates carried through bronze and silver: they identify one
# delivered message, make replays idempotent and give facts stable keys.
SOURCE_COLUMNS = ["topic_partition", "topic_offset"]

BRONZE_COLUMNS = TELEMETRY_FIELDS + ["ingestion_timestamp", "is_valid"]
SILVER_COLUMNS = BRONZE_COLUMNS + [
    "event_time", "date", "hour", "temperature_c", "humidity_pct", "pressure_hpa",
    "vibration_mm", "power_kw",
]

HOURLY_ENERGY_COLUMNS = ["date", "hour", "site_id", "building_id", "asset_id",
                         "total_energy_kwh", "avg_power_kw", "updated_at"]
DAILY_UTILIZATION_COLUMNS = ["date", "site_id", "building_id", "asset_id",
                             "reading_count", "updated_at"]
AVG_ENVIRONMENT_COLUMNS = ["date", "hour", "site_id", "avg_temp_c", "avg_humidity_pct",
                           "avg_pressure_hpa", "updated_at"]

DIM_SITE_COLUMNS = ["site_id", "site_name", "region", "created_at"]
DIM_BUILDING_COLUMNS = ["building_id", "site_id", "building_name", "floors", "created_at"]
DIM_ASSET_COLUMNS = ["asset_id", "building_id", "asset_name", "asset_type", "manufacturer",
                     "installation_date", "created_at"]
DIM_TIME_COLUMNS = ["time_id", "date", "hour", "minute"]
FACT_TELEMETRY_COLUMNS = ["telemetry_id", "time_id", "site_id", "building_id", "asset_id",
                          "temperature", "humidity", "pressure", "vibration",
                          "power_consumption", "operating_mode", "ingestion_timestamp"]
FACT_ENERGY_COLUMNS = ["energy_id", "time_id", "site_id", "building_id", "asset_id",
                       "energy_kwh", "updated_at"]
FACT_EVENT_COLUMNS = ["event_id", "time_id", "asset_id", "event_type", "severity",
                      "message", "ingestion_timestamp"]

# Stored bronze, silver and hourly gold tables, with source coordinates.
# Declared so partition columns (date) keep their types when read back.
BRONZE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("building_id", T.StringType()),
    T.StructField("asset_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("vibration", T.DoubleType()),
    T.StructField("power_consumption", T.DoubleType()),
    T.StructField("operating_mode", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("is_valid", T.BooleanType()),
])
SILVER_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [
    T.StructField("event_time", T.TimestampType()),
    T.StructField("date", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    T.StructField("pressure_hpa", T.DoubleType()),
    T.StructField("vibration_mm", T.DoubleType()),
    T.StructField("power_kw", T.DoubleType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("building_id", T.StringType()),
    T.StructField("asset_id", T.StringType()),
    T.StructField("total_energy_kwh", T.DoubleType()),
    T.StructField("avg_power_kw", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])


# Operating modes a reading may report (exact text).
OPERATING_MODES = ["Normal", "Idle", "Maintenance", "Fault"]

# The reporting clock of the ready-made jobs and reports in ``plans``; everything
# else goes by the current time unless told otherwise.
DEFAULT_AS_OF = datetime(2026, 3, 28, 12, 0, 0, tzinfo=timezone.utc)

# The two facts with ingestion times are stored by the day of ingestion (UTC).
INGESTION_DATE = "ingestion_date"
FACT_TELEMETRY_SCHEMA = (
    "telemetry_id string, time_id bigint, site_id string, building_id string, asset_id string, "
    "temperature decimal(5,2), humidity decimal(5,2), pressure decimal(6,2), vibration decimal(5,2), "
    "power_consumption decimal(10,2), operating_mode string, ingestion_timestamp timestamp, "
    f"{INGESTION_DATE} date")
FACT_EVENT_SCHEMA = (
    "event_id string, time_id bigint, asset_id string, event_type string, severity string, "
    f"message string, ingestion_timestamp timestamp, {INGESTION_DATE} date")


def as_utc(ts: datetime) -> datetime:
    """Treat a naive datetime as UTC."""
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
