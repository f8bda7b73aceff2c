"""The asset registers: earlier descriptions, and ids that do not agree."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions import strict_date
from wattlake.operators.warehouse import decode_metadata

DESCRIPTION = ["asset_name", "asset_type", "manufacturer", "installation_date"]


def dim_asset_history(metadata_log: DataFrame) -> DataFrame:
    """Every version of each asset's description with its period of validity.

    A version starts when a message arrives that differs from the one before and
    ends when the next starts.  Of messages that arrive at the same time, the
    one with the highest partition, then offset, counts.  Returns asset_id,
    version (from 1), the description, valid_from, valid_to (null for the last
    version) and is_current.
    """
    described = decode_metadata(metadata_log).where(F.col("asset_id").isNotNull())
    description = F.struct(*DESCRIPTION[:3], strict_date(F.col("installation_date")).alias("installation_date"))
    messages = (described.groupBy("asset_id", "arrival_ts")
                .agg(F.max_by(description, F.struct("topic_partition", "topic_offset")).alias("is")))
    in_order = Window.partitionBy("asset_id").orderBy("arrival_ts")
    versions = (messages.withColumn("was", F.lag("is").over(in_order))
                .where(~F.col("is").eqNullSafe(F.col("was"))))
    next_start = F.lead("arrival_ts").over(in_order)
    return versions.select(
        "asset_id", F.row_number().over(in_order).alias("version"), *[F.col("is")[c].alias(c) for c in DESCRIPTION],
        F.col("arrival_ts").alias("valid_from"), next_start.alias("valid_to"), next_start.isNull().alias("is_current"))


def _folded(asset_id: Column) -> Column:
    """An id without the spaces around it and the case of A-Z."""
    return F.translate(F.trim(asset_id), string.ascii_uppercase, string.ascii_lowercase)


def asset_register_reconciliation(placements: DataFrame, dim_asset: DataFrame, fact_telemetry: DataFrame,
                                  fact_event: DataFrame) -> DataFrame:
    """Every asset id in use and the registered asset that it stands for.

    That is the id itself if it is placed, or else the only placed id that
    differs from it in nothing but spaces around it and case.  Returns asset_id,
    is_placed, is_described, readings, events, registered_id and
    misplaced_readings: those whose site and building are not where the
    registered asset is placed.  Facts are counted before they meet the registers.
    """
    placed = placements.where(F.col("asset_id").isNotNull()).select("site_id", "building_id", "asset_id").distinct()
    places = fact_telemetry.groupBy("asset_id", "site_id", "building_id").agg(F.count("*").alias("readings"))
    sources = [
        placed.select("asset_id", F.lit("placed").alias("source"), F.lit(1).cast("long").alias("rows")),
        dim_asset.select("asset_id", F.lit("described"), F.lit(1).cast("long")),
        places.select("asset_id", F.lit("reading"), "readings"),
        fact_event.groupBy("asset_id").agg(F.count("*").alias("rows")).select("asset_id", F.lit("event"), "rows"),
    ]

    def rows_of(source: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("source") == source, F.col("rows"))), F.lit(0))

    known = (sources[0].union(sources[1]).union(sources[2]).union(sources[3]).where(F.col("asset_id").isNotNull())
             .groupBy("asset_id").agg((rows_of("placed") > 0).alias("is_placed"),
                                      (rows_of("described") > 0).alias("is_described"),
                                      rows_of("reading").alias("readings"), rows_of("event").alias("events")))
    meant = (placed.groupBy(_folded(F.col("asset_id")).alias("folded"))
             .agg(F.min("asset_id").alias("only"), F.max("asset_id").alias("last"))
             .where("only = last").select("folded", "only"))
    traced = (known.join(meant, _folded(F.col("asset_id")) == F.col("folded"), "left")
              .withColumn("registered_id", F.when(F.col("is_placed"), F.col("asset_id")).otherwise(F.col("only")))
              .drop("folded", "only"))
    right = placed.select(F.col("asset_id").alias("registered_id"), "site_id", "building_id")
    misplaced = (places.where("site_id IS NOT NULL AND building_id IS NOT NULL")
                 .join(traced.where("registered_id IS NOT NULL").select("asset_id", "registered_id"), "asset_id")
                 .join(right, ["registered_id", "site_id", "building_id"], "left_anti")
                 .groupBy("asset_id").agg(F.sum("readings").alias("misplaced")))
    return traced.join(misplaced, "asset_id", "left").select(
        "asset_id", "is_placed", "is_described", "readings", "events", "registered_id",
        F.coalesce("misplaced", F.lit(0)).alias("misplaced_readings"))
