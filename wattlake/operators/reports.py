"""Operational reports over the star schema.

All reports are lazy DataFrames.  Conventions:

* ids are compared as exact text; a null key forms its own group;
* sums of ``energy_kwh`` are exact DECIMAL(20,2) sums, nulls skipped;
* sorts state where nulls go (last), and top-k reports use ``orderBy().limit()``
  so Spark keeps a bounded top-k per task instead of sorting everything;
* "the assets of a site" are the distinct assets with energy rows at that site,
  found with a semi join, so an event or reading counts once however many
  energy rows its asset has.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattlake.schemas import as_utc

TOTAL = DecimalType(20, 2)


def _trailing(ts: str, as_of: datetime, window: timedelta) -> Column:
    """``ts >= as_of - window``: lower bound inclusive, no upper bound."""
    return F.col(ts) >= F.lit(as_utc(as_of) - window)


def entity_filter(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` as exact text (pushed to the scan)."""
    return df.where(F.col(column) == F.lit(value))


def trailing_filter(df: DataFrame, ts_col: str, as_of: datetime,
                    window: timedelta) -> DataFrame:
    """Rows with ``ts_col >= as_of - window``; later rows are kept too."""
    return df.where(_trailing(ts_col, as_of, window))


def site_assets_with_energy(fact_energy: DataFrame, site_id: str) -> DataFrame:
    """Distinct non-null assets with energy rows at one site."""
    return (fact_energy.where((F.col("site_id") == site_id) & F.col("asset_id").isNotNull())
            .select("asset_id").distinct())


def site_asset_pairs(fact_energy: DataFrame) -> DataFrame:
    """Distinct (site_id, asset_id) pairs of energy rows, both non-null."""
    return (fact_energy.where(F.col("site_id").isNotNull() & F.col("asset_id").isNotNull())
            .select("site_id", "asset_id").distinct())


def daily_site_energy(fact_energy: DataFrame, dim_time: DataFrame) -> DataFrame:
    """(site_id, date, total): energy per site and day through dim_time."""
    return (fact_energy.select("time_id", "site_id", "energy_kwh")
            .join(dim_time.select("time_id", "date"), "time_id")
            .groupBy("site_id", "date")
            .agg(F.sum("energy_kwh").cast(TOTAL).alias("total")))


# ------------------------------------------------------------ energy reports

def top_assets_by_energy(fact_energy: DataFrame, k: int = 10) -> DataFrame:
    """The k assets with the largest all-time energy; ties by asset_id."""
    totals = fact_energy.groupBy("asset_id").agg(
        F.sum("energy_kwh").cast(TOTAL).alias("total_energy"))
    return (totals.orderBy(F.desc_nulls_last("total_energy"), F.asc_nulls_last("asset_id"))
            .limit(k))


def site_avg_daily_energy(fact_energy: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Mean daily energy per site over the days with energy rows."""
    daily = daily_site_energy(fact_energy, dim_time)
    mean = F.try_divide(F.sum("total").cast("double"), F.count("total").cast("double"))
    return daily.groupBy("site_id").agg(mean.alias("avg_daily_energy"))


def site_daily_energy(fact_energy: DataFrame, dim_time: DataFrame, site_id: str,
                      descending: bool = True) -> DataFrame:
    """Daily totals of one site, newest first (API) or oldest first (charts)."""
    site_rows = entity_filter(fact_energy, "site_id", site_id)
    daily = (site_rows.select("time_id", "energy_kwh")
             .join(dim_time.select("time_id", "date"), "time_id")
             .groupBy("date").agg(F.sum("energy_kwh").cast(TOTAL).alias("total_energy")))
    order = F.desc("date") if descending else F.asc("date")
    return daily.orderBy(order)


def site_daily_energy_all_sites(fact_energy: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Daily totals of every site at once, by site then date."""
    return (daily_site_energy(fact_energy, dim_time)
            .withColumnRenamed("total", "total_energy")
            .orderBy(F.asc_nulls_last("site_id"), F.asc("date")))


def site_hourly_load_profile(fact_energy: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The daily load shape of every site: for each hour of the day, the mean
    of the site's hourly energy totals over the days that hour has rows.

    Totals are first summed per site and clock hour (a few thousand rows per
    site and year), then averaged per hour of day.
    """
    hourly = (fact_energy.select("time_id", "site_id", "energy_kwh")
              .join(dim_time.select("time_id", "date", "hour"), "time_id")
              .groupBy("site_id", "date", "hour")
              .agg(F.sum("energy_kwh").cast(TOTAL).alias("total")))
    mean = F.try_divide(F.sum("total").cast("double"), F.count("total").cast("double"))
    return (hourly.groupBy("site_id", "hour")
            .agg(mean.alias("avg_hourly_energy"), F.count(F.lit(1)).alias("days"))
            .orderBy(F.asc_nulls_last("site_id"), F.asc("hour")))


def site_energy_by_asset_type(fact_energy: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Energy per site and asset type, with the number of assets behind it.

    Energy is first summed per (site, asset), so the join with dim_asset
    carries one row per asset however many energy rows it has.  Assets
    without metadata fall under a null type; a null site is its own group.
    """
    per_asset = (fact_energy.where(F.col("asset_id").isNotNull())
                 .groupBy("site_id", "asset_id")
                 .agg(F.sum("energy_kwh").alias("energy")))
    types = dim_asset.select("asset_id", "asset_type")
    return (per_asset.join(types, "asset_id", "left")
            .groupBy("site_id", "asset_type")
            .agg(F.sum("energy").cast(TOTAL).alias("total_energy"),
                 F.count(F.lit(1)).alias("assets"))
            .orderBy(F.asc_nulls_last("site_id"), F.asc_nulls_last("asset_type")))


def site_total_energy(fact_energy: DataFrame, site_id: str) -> DataFrame:
    """All-time energy of one site: one row, null when it has none."""
    return (entity_filter(fact_energy, "site_id", site_id)
            .agg(F.sum("energy_kwh").cast(TOTAL).alias("total")))


def site_active_assets(fact_energy: DataFrame, site_id: str) -> DataFrame:
    """Exact number of distinct assets with energy rows at one site."""
    return (entity_filter(fact_energy, "site_id", site_id)
            .agg(F.count_distinct("asset_id").alias("count")))


def site_active_assets_approx(fact_energy: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active assets per site (HyperLogLog++).

    Each task keeps one small sketch per site, so the estimate costs one
    narrow aggregate however many assets and rows there are.
    """
    return (fact_energy.where(F.col("site_id").isNotNull())
            .groupBy("site_id")
            .agg(F.approx_count_distinct("asset_id", rsd).alias("approx_active_assets")))


def site_energy_spikes(fact_energy: DataFrame, dim_time: DataFrame,
                       threshold: float = 0.2) -> DataFrame:
    """Site-days whose total rose more than ``threshold`` over the previous
    observed day of the same site.

    The window runs over daily totals (a few hundred rows per site a year),
    never over raw rows.  The comparison is exact decimal arithmetic, so a
    rise of exactly the threshold is not reported; ``pct_increase`` is
    reported as a double.
    """
    from pyspark.sql import Window

    daily = daily_site_energy(fact_energy, dim_time)
    by_site = Window.partitionBy("site_id").orderBy("date")
    prev = daily.withColumn("prev_total", F.lag("total").over(by_site))
    rise = F.col("total") - F.col("prev_total")
    limit = F.col("prev_total") * F.lit(threshold).cast(DecimalType(10, 6))
    exceeds = (F.when(F.col("prev_total") > 0, rise > limit)
               .when(F.col("prev_total") < 0, rise < limit)
               .otherwise(F.lit(False)))
    pct = rise.cast("double") / F.col("prev_total").cast("double") * 100
    return (prev.where(F.col("prev_total").isNotNull() & F.col("total").isNotNull() & exceeds)
            .select("site_id", "date", "total", "prev_total", pct.alias("pct_increase"))
            .orderBy(F.asc_nulls_last("site_id"), F.asc("date")))


def site_energy_overview(fact_energy: DataFrame, fact_event: DataFrame) -> DataFrame:
    """Total energy, active assets and High-severity events for every site.

    Events are first counted per asset, then spread over the sites the asset
    has energy rows at, so the hot asset's events never meet a fan-out.
    """
    totals = (fact_energy.where(F.col("site_id").isNotNull())
              .groupBy("site_id").agg(F.sum("energy_kwh").cast(TOTAL).alias("total_energy")))
    pairs = site_asset_pairs(fact_energy)
    active = pairs.groupBy("site_id").agg(F.count(F.lit(1)).alias("active_assets"))
    high = (fact_event.where(F.col("severity") == "High")
            .groupBy("asset_id").agg(F.count(F.lit(1)).alias("n")))
    high_by_site = (pairs.join(high, "asset_id")
                    .groupBy("site_id").agg(F.sum("n").alias("high_severity_events")))
    return (totals.join(active, "site_id", "left").join(high_by_site, "site_id", "left")
            .select("site_id", "total_energy",
                    F.coalesce("active_assets", F.lit(0)).cast("bigint").alias("active_assets"),
                    F.coalesce("high_severity_events", F.lit(0)).cast("bigint")
                    .alias("high_severity_events")))


# ------------------------------------------------------------ event reports

def frequent_fault_assets(fact_event: DataFrame, as_of: datetime, days: int = 30,
                          threshold: int = 10) -> DataFrame:
    """Assets with more than ``threshold`` Fault events ingested in the window."""
    recent = trailing_filter(fact_event, "ingestion_timestamp", as_of, timedelta(days=days))
    return (entity_filter(recent, "event_type", "Fault")
            .groupBy("asset_id").agg(F.count(F.lit(1)).alias("fault_count"))
            .where(F.col("fault_count") > threshold))


def site_high_severity_count(fact_event: DataFrame, fact_energy: DataFrame,
                             site_id: str) -> DataFrame:
    """High-severity events of any type raised by the assets of one site."""
    assets = site_assets_with_energy(fact_energy, site_id)
    return (fact_event.where(F.col("severity") == "High")
            .join(assets, "asset_id", "left_semi")
            .agg(F.count(F.lit(1)).alias("faults")))


def site_event_distribution(fact_event: DataFrame, fact_energy: DataFrame,
                            site_id: str) -> DataFrame:
    """Events by type and severity for the assets of one site."""
    assets = site_assets_with_energy(fact_energy, site_id)
    return (fact_event.join(assets, "asset_id", "left_semi")
            .groupBy("event_type", "severity").agg(F.count(F.lit(1)).alias("count")))


def site_event_distribution_all_sites(fact_event: DataFrame, fact_energy: DataFrame,
                                      ) -> DataFrame:
    """Events by type and severity for every site's assets at once."""
    per_asset = (fact_event.groupBy("asset_id", "event_type", "severity")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (site_asset_pairs(fact_energy).join(per_asset, "asset_id")
            .groupBy("site_id", "event_type", "severity")
            .agg(F.sum("n").cast("bigint").alias("count")))


# ------------------------------------------------------------ reading reports

READING_COLUMNS = ["temperature", "humidity", "vibration", "power_consumption",
                   "operating_mode", "ingestion_timestamp"]


def asset_health(fact_telemetry: DataFrame, asset_id: str) -> DataFrame:
    """The latest-ingested reading of one asset, or no row."""
    return (entity_filter(fact_telemetry, "asset_id", asset_id)
            .orderBy(F.desc("ingestion_timestamp")).limit(1)
            .select(*READING_COLUMNS))


def asset_latest_reading_all(fact_telemetry: DataFrame) -> DataFrame:
    """The latest-ingested reading of every asset at once.

    ``max_by`` combines map-side, so each task sends one row per asset to the
    shuffle however many readings the asset has.
    """
    return (fact_telemetry.where(F.col("asset_id").isNotNull())
            .groupBy("asset_id")
            .agg(F.max_by(F.struct(*READING_COLUMNS), F.col("ingestion_timestamp")).alias("r"))
            .select("asset_id", "r.*"))


def silent_assets(dim_asset: DataFrame, fact_telemetry: DataFrame, as_of: datetime,
                  hours: int = 24) -> DataFrame:
    """Known assets with no reading ingested in the window, including never."""
    # Distinct first: partial aggregation collapses a hot asset's readings
    # inside each task, so the anti join never sees them one by one.
    recent = (fact_telemetry
              .where(_trailing("ingestion_timestamp", as_of, timedelta(hours=hours))
                     & F.col("asset_id").isNotNull())
              .select("asset_id").distinct())
    return (dim_asset.where(F.col("asset_id").isNotNull()).select("asset_id").distinct()
            .join(recent, "asset_id", "left_anti"))


def silent_assets_by_site(silent: DataFrame, placements: DataFrame) -> DataFrame:
    """Silent assets with the building and site of their placement."""
    placed = (placements.where(F.col("asset_id").isNotNull())
              .groupBy("asset_id").agg(F.min(F.struct("building_id", "site_id")).alias("p"))
              .select("asset_id", "p.building_id", "p.site_id"))
    return silent.join(placed, "asset_id", "left").select("asset_id", "building_id", "site_id")


def building_hourly_utilization(fact_telemetry: DataFrame) -> DataFrame:
    """Readings per building and ingestion hour, sorted, nulls last."""
    return (fact_telemetry
            .groupBy("building_id", F.date_trunc("hour", "ingestion_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reading_count"))
            .orderBy(F.asc_nulls_last("building_id"), F.asc_nulls_last("hour")))


LATEST_COLUMNS = ["asset_id", "temperature", "humidity", "power_consumption"]


def asset_reporting_gaps(fact_telemetry: DataFrame, hours: int = 6) -> DataFrame:
    """Gaps longer than ``hours`` between consecutive ingested readings of
    each asset: asset_id, gap_start, gap_end and gap_hours.

    A window over every reading of an asset would put a hot asset's readings
    in one task.  Instead readings are bucketed into windows exactly ``hours``
    wide: two readings in one bucket are less than ``hours`` apart, so every
    longer gap runs from the last reading of a non-empty bucket to the first
    reading of the asset's next non-empty bucket.  The job is therefore a
    min/max aggregate per (asset, bucket), combined map-side, and a window
    over at most one row per asset and bucket.  The result is exact.
    """
    from pyspark.sql import Window

    width = hours * 3_600_000_000
    buckets = (fact_telemetry.where(F.col("asset_id").isNotNull()
                                    & F.col("ingestion_timestamp").isNotNull())
               .groupBy("asset_id",
                        F.floor(F.unix_micros("ingestion_timestamp") / width).alias("bucket"))
               .agg(F.min("ingestion_timestamp").alias("first_ts"),
                    F.max("ingestion_timestamp").alias("last_ts")))
    by_asset = Window.partitionBy("asset_id").orderBy("bucket")
    gaps = buckets.select(
        "asset_id",
        F.lag("last_ts").over(by_asset).alias("gap_start"),
        F.col("first_ts").alias("gap_end"))
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (gaps.where(micros > width)
            .select("asset_id", "gap_start", "gap_end",
                    (micros / 3_600_000_000).alias("gap_hours")))


CONTEXT_COLUMNS = ["temperature", "humidity", "vibration", "power_consumption",
                   "operating_mode"]


def fault_reading_context(fact_event: DataFrame, fact_telemetry: DataFrame,
                          bucket_minutes: int = 1) -> DataFrame:
    """Each Fault event with its asset's latest reading ingested at or before
    the event was ingested (an as-of join on ingestion time; null reading
    columns when the asset had none yet).

    Time is cut into buckets of ``bucket_minutes``.  Inside a bucket, events
    and readings of one asset are merged in time order and each event takes
    the last reading before it (a window over one asset-bucket, so a hot
    asset is spread over many small partitions).  An event with no earlier
    reading in its own bucket takes the last reading of the asset's nearest
    earlier bucket, carried forward over a timeline with one row per
    asset-bucket.  No pairs of events and readings are ever formed.
    """
    from pyspark.sql import Window

    width = bucket_minutes * 60_000_000
    bucket = F.floor(F.unix_micros("ts") / width)
    reading = F.struct(F.col("ingestion_timestamp").alias("reading_ingested"),
                       *CONTEXT_COLUMNS)
    readings = (fact_telemetry.where(F.col("asset_id").isNotNull()
                                     & F.col("ingestion_timestamp").isNotNull())
                .select("asset_id", F.col("ingestion_timestamp").alias("ts"),
                        reading.alias("reading"))
                .withColumn("bucket", bucket))
    events = (fact_event.where((F.col("event_type") == "Fault") & F.col("asset_id").isNotNull())
              .select("event_id", "asset_id", F.col("ingestion_timestamp").alias("ts"))
              .withColumn("bucket", bucket))
    event_buckets = events.select("asset_id", "bucket").distinct()
    # Only readings that share an asset-bucket with an event take part in the
    # in-bucket merge; the rest reach events through the carried timeline.
    nearby = readings.join(event_buckets, ["asset_id", "bucket"], "left_semi")
    merged = (nearby.select("asset_id", "bucket", "ts", F.lit(0).alias("kind"), "reading",
                            F.lit(None).cast("string").alias("event_id"))
              .unionByName(events.select("asset_id", "bucket", "ts", F.lit(1).alias("kind"),
                                         F.lit(None).cast(readings.schema["reading"].dataType)
                                         .alias("reading"), "event_id")))
    in_bucket = Window.partitionBy("asset_id", "bucket").orderBy("ts", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = (merged.withColumn("prior", F.last("reading", ignorenulls=True).over(in_bucket))
               .where(F.col("kind") == 1))
    last_in_bucket = readings.groupBy("asset_id", "bucket").agg(
        F.max_by("reading", "ts").alias("last"))
    timeline = last_in_bucket.join(event_buckets, ["asset_id", "bucket"], "full")
    earlier = Window.partitionBy("asset_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = timeline.select("asset_id", "bucket",
                              F.last("last", ignorenulls=True).over(earlier).alias("before"))
    joined = matched.join(carried, ["asset_id", "bucket"], "left")
    best = F.coalesce("prior", "before")
    return joined.select("event_id", "asset_id", F.col("ts").alias("event_ingested"),
                         *[best.getField(c).alias(c) for c in ["reading_ingested",
                                                               *CONTEXT_COLUMNS]])


def site_latest_readings(fact_telemetry: DataFrame, fact_energy: DataFrame, site_id: str,
                         n: int = 10) -> DataFrame:
    """The n latest-ingested readings among the assets of one site."""
    assets = site_assets_with_energy(fact_energy, site_id)
    return (fact_telemetry.join(assets, "asset_id", "left_semi")
            .orderBy(F.desc("ingestion_timestamp")).limit(n)
            .select(*LATEST_COLUMNS))


def site_latest_readings_fan_out(fact_telemetry: DataFrame, fact_energy: DataFrame,
                                 site_id: str, n: int = 10) -> DataFrame:
    """The n latest rows of the join of readings with the site's energy rows
    on asset_id, where each reading repeats once per energy row of its asset.

    The pairs are never built: the n latest pairs are copies of at most the n
    latest matching readings, so those readings are taken first and each is
    repeated min(copies, n) times before the final cut.
    """
    copies = (fact_energy.where((F.col("site_id") == site_id) & F.col("asset_id").isNotNull())
              .groupBy("asset_id").agg(F.count(F.lit(1)).alias("copies")))
    latest = (fact_telemetry.join(copies, "asset_id")
              .orderBy(F.desc("ingestion_timestamp")).limit(n))
    repeated = latest.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least(F.col("copies"), F.lit(n)).cast("int"))))
    return (repeated.orderBy(F.desc("ingestion_timestamp")).limit(n)
            .select(*LATEST_COLUMNS))


# ------------------------------------------------------------ asset reports

def site_assets(dim_asset: DataFrame, dim_building: DataFrame, site_id: str) -> DataFrame:
    """Assets of one site, reached through their buildings."""
    buildings = entity_filter(dim_building, "site_id", site_id).select("building_id")
    return (dim_asset.join(buildings, "building_id", "left_semi")
            .select("asset_id", "asset_name", "asset_type", "building_id"))


def site_assets_all(dim_asset: DataFrame, dim_building: DataFrame) -> DataFrame:
    """Every asset whose building is in dim_building, with that building's site."""
    return (dim_asset.join(dim_building.select("building_id", "site_id"), "building_id")
            .select("site_id", "asset_id", "asset_name", "asset_type", "building_id"))
