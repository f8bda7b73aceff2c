"""Star-schema loads: four dimensions and three facts.

Keys are deterministic so reruns give the same rows: ``time_id`` is the
minute as yyyyMMddHHmm, ``energy_id`` hashes the hourly grain and
``telemetry_id`` names the delivered message it came from.  "Newest" and
"first" picks per key use ``max_by``/``min_by`` aggregates, which combine
map-side, rather than a window that would send a hot key's rows to one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from wattlake.functions import (
    decode_json_object, fixed_point, hour_key, minute_key, parse_event_time, stable_key,
    strict_date,
)
from wattlake.schemas import (
    DIM_ASSET_COLUMNS, DIM_BUILDING_COLUMNS, DIM_SITE_COLUMNS, DIM_TIME_COLUMNS, EVENT_BODY,
    FACT_ENERGY_COLUMNS, FACT_EVENT_COLUMNS, FACT_TELEMETRY_COLUMNS, METADATA_BODY, as_utc,
)

ARRIVAL_ORDER = ["arrival_ts", "topic_partition", "topic_offset"]


# ---------------------------------------------------------------- dimensions

def dim_site(placements: DataFrame, sites: DataFrame, as_of: datetime) -> DataFrame:
    """One row per site found in the placement register or the site register.

    Name and region come from the site register as stored; both are null for
    a site known only from placements.
    """
    ids = (placements.select("site_id").union(sites.select("site_id"))
           .where(F.col("site_id").isNotNull()).distinct())
    register = sites.select("site_id", "site_name", "region")
    return (ids.join(register, "site_id", "left")
            .withColumn("created_at", F.lit(as_utc(as_of)))
            .select(*DIM_SITE_COLUMNS))


def dim_building(placements: DataFrame, as_of: datetime) -> DataFrame:
    """One row per building of the placement register, with its site."""
    return (placements.where(F.col("building_id").isNotNull())
            .groupBy("building_id").agg(F.min("site_id").alias("site_id"))
            .withColumns({
                "building_name": F.concat(F.lit("Building "), F.col("building_id")),
                "floors": F.lit(None).cast(IntegerType()),
                "created_at": F.lit(as_utc(as_of)),
            })
            .select(*DIM_BUILDING_COLUMNS))


def asset_buildings(placements: DataFrame) -> DataFrame:
    """(asset_id, building_id) for every placed asset."""
    return (placements.where(F.col("asset_id").isNotNull())
            .groupBy("asset_id").agg(F.min("building_id").alias("building_id")))


def decode_metadata(log: DataFrame) -> DataFrame:
    body = decode_json_object(F.col("value"), METADATA_BODY)
    return log.select(*ARRIVAL_ORDER, F.inline_outer(F.array(body)))  # parsed once, also if filtered


def newest_metadata(decoded: DataFrame) -> DataFrame:
    """Per asset, the message with the latest arrival (ties: higher partition,
    then higher offset).  Works on a stream as a stateful aggregation."""
    fields = ["asset_name", "asset_type", "manufacturer", "installation_date", "arrival_ts",
              "topic_partition", "topic_offset"]
    return (decoded.where(F.col("asset_id").isNotNull())
            .groupBy("asset_id")
            .agg(F.max_by(F.struct(*fields), F.struct(*ARRIVAL_ORDER)).alias("m"))
            .select("asset_id", "m.*"))


def dim_asset_from_newest(newest: DataFrame, placements: DataFrame, as_of: datetime,
                          ) -> DataFrame:
    return (newest.join(asset_buildings(placements), "asset_id", "left")
            .withColumns({
                "installation_date": strict_date(F.col("installation_date")),
                "created_at": F.lit(as_utc(as_of)),
            })
            .select(*DIM_ASSET_COLUMNS))


def dim_asset(metadata_log: DataFrame, placements: DataFrame, as_of: datetime) -> DataFrame:
    """One row per described asset from its newest metadata message.

    The building comes from placements (null when the asset is not placed);
    the site named in the message is not used.  Text is copied as sent.
    """
    return dim_asset_from_newest(newest_metadata(decode_metadata(metadata_log)), placements,
                                 as_of)


def minute_rows(times: DataFrame) -> DataFrame:
    """dim_time rows for a column ``t`` of instants: each minute seen, plus
    minute 0 of each hour seen."""
    minutes = (times.where(F.col("t").isNotNull())
               .select(F.date_trunc("minute", "t").alias("t")).distinct())
    # One pass gives both; a union would read and decode the times twice.
    return (minutes.select(F.explode(F.array("t", F.date_trunc("hour", "t"))).alias("t")).distinct()
            .select(minute_key(F.col("t")).alias("time_id"),
                    F.to_date("t").alias("date"),
                    F.hour("t").alias("hour"),
                    F.minute("t").alias("minute"))
            .select(*DIM_TIME_COLUMNS))


def dim_time(silver: DataFrame, fact_event_rows: DataFrame) -> DataFrame:
    """The time dimension over reading event times and event times.

    Both inputs are reduced to distinct minutes before they meet, so the
    shuffle carries at most one row per minute per task.
    """
    reading_times = silver.select(F.col("event_time").alias("t"))
    event_times = fact_event_rows.select(F.col("event_time").alias("t"))
    return minute_rows(reading_times.union(event_times))


def merge_dim_time(existing: DataFrame, additions: DataFrame) -> DataFrame:
    """Rows of ``additions`` whose ``time_id`` is not in ``existing`` yet."""
    return additions.join(existing.select("time_id"), "time_id", "left_anti").select(
        *DIM_TIME_COLUMNS)


# ---------------------------------------------------------------- facts

def fact_telemetry(silver: DataFrame) -> DataFrame:
    """Each timed silver reading as fixed-point measures with its minute key.

    ``telemetry_id`` is the message's partition and offset, unique per
    message and stable across reruns; repeated bodies stay separate rows.
    Power stays in watts.
    """
    return (silver.where(F.col("event_time").isNotNull())
            .select(
                F.format_string("%d-%d", "topic_partition", "topic_offset").alias("telemetry_id"),
                minute_key(F.col("event_time")).alias("time_id"),
                "site_id", "building_id", "asset_id",
                fixed_point(F.col("temperature"), 5, 2).alias("temperature"),
                fixed_point(F.col("humidity"), 5, 2).alias("humidity"),
                fixed_point(F.col("pressure"), 6, 2).alias("pressure"),
                fixed_point(F.col("vibration"), 5, 2).alias("vibration"),
                fixed_point(F.col("power_consumption"), 10, 2).alias("power_consumption"),
                "operating_mode", "ingestion_timestamp")
            .select(*FACT_TELEMETRY_COLUMNS))


def fact_energy(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Gold hourly energy mapped column by column onto the energy fact.

    Rows without a date (unparseable event times) have no time key and are
    left out.  ``energy_kwh`` is the total rounded half up to two places.
    """
    time_id = hour_key(F.col("date"), F.col("hour"))
    return (hourly.where(F.col("date").isNotNull())
            .select(
                stable_key(time_id, F.col("site_id"), F.col("building_id"),
                           F.col("asset_id")).alias("energy_id"),
                time_id.alias("time_id"),
                "site_id", "building_id", "asset_id",
                fixed_point(F.col("total_energy_kwh"), 10, 2).alias("energy_kwh"),
                F.lit(as_utc(as_of)).alias("updated_at"))
            .select(*FACT_ENERGY_COLUMNS))


def decode_events(log: DataFrame) -> DataFrame:
    body = decode_json_object(F.col("value"), EVENT_BODY)
    return log.select(*ARRIVAL_ORDER, F.inline_outer(F.array(body)))  # parsed once, also if filtered


def first_events(decoded: DataFrame) -> DataFrame:
    """Per event id, the message that arrived first (ties: lower partition,
    then lower offset).  Works on a stream as a stateful aggregation."""
    fields = ["timestamp", "asset_id", "event_type", "severity", "message", "arrival_ts",
              "topic_partition", "topic_offset"]
    return (decoded.where(F.col("event_id").isNotNull())
            .groupBy("event_id")
            .agg(F.min_by(F.struct(*fields), F.struct(*ARRIVAL_ORDER)).alias("e"))
            .select("event_id", "e.*"))


def event_rows(first: DataFrame) -> DataFrame:
    """fact_event rows plus the parsed ``event_time`` (used by dim_time)."""
    event_time = parse_event_time(F.col("timestamp"))
    return first.select(
        "event_id", minute_key(event_time).alias("time_id"), "asset_id", "event_type",
        "severity", "message", F.col("arrival_ts").alias("ingestion_timestamp"),
        event_time.alias("event_time"))


def fact_event(event_log: DataFrame) -> DataFrame:
    """One row per event id, the first message to arrive; text as sent."""
    return event_rows(first_events(decode_events(event_log))).select(*FACT_EVENT_COLUMNS)
