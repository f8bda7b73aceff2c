"""Figures that depend on how long an asset stayed as its last reading said.

Every reading holds until the asset's next one.  To find that one without putting
all readings of a busy asset into one task, time is cut into days or hours: windows
run inside one of them, and a second, small window over one row for each links it
to the asset's next that has readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattlake.functions import exact_mean

HOUR_MICROS = 3_600_000_000


def with_next(points: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add ``next``: time and value of the key's following row, null for its last.

    ``points`` has one row per key and time.  A null value is kept as a value.
    """
    point = F.struct(F.col(time).alias("time"), F.col(value).alias("value"))
    days = points.withColumn("day", F.date_trunc("day", time)).withColumn("point", point)
    in_day = Window.partitionBy(key, "day").orderBy(time)
    later = Window.partitionBy(key).orderBy("day")
    first = (days.groupBy(key, "day").agg(F.min_by("point", time).alias("first"))
             .select(key, "day", F.lead("first").over(later).alias("following")))
    return (days.withColumn("next", F.lead("point").over(in_day)).join(first, [key, "day"])
            .select(*points.columns, F.coalesce("next", "following").alias("next")))


def _seconds(micros: Column, precision: int) -> Column:
    """Exact seconds with six decimals."""
    return (micros.cast(DecimalType(20, 0)) / F.lit(1_000_000).cast(DecimalType(7, 0))).cast(DecimalType(precision, 6))


def metered_energy_hourly(silver: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Energy of each asset and hour from power held over elapsed time.

    Returns asset_id, hour (its start), covered_seconds and energy_kwh.  Unlike
    ``hourly_energy``, the figure does not grow with the number of readings.
    Readings of one asset and time count once, with their mean power.  After an
    asset's last reading, and where none follows within ``gap_hours``, the
    power is unknown and adds nothing.
    """
    power, gap = F.col("power_consumption"), gap_hours * HOUR_MICROS
    start, hour = F.col("start"), F.col("hour")
    readings = (silver.where(F.col("event_time").isNotNull() & (F.abs(power) < float("inf")))
                .select("asset_id", F.unix_micros("event_time").alias("start"), power.alias("power"))
                .withColumn("hour", F.floor(start / HOUR_MICROS)).repartition("asset_id", "hour"))
    # Both windows use one sort inside each asset-hour, so readings move once; what
    # links the hours of an asset is one row for each of them.
    same_time = Window.partitionBy("asset_id", "hour", "start")
    in_hour = Window.partitionBy("asset_id", "hour").orderBy("start")
    points = (readings.withColumn("watts", exact_mean(F.col("power"), same_time))
              .withColumn("next", F.lead("start").over(in_hour))
              .where(F.col("next").isNull() | (F.col("next") > start)))
    held = F.when(F.col("next") - start <= gap, F.col("next") - start)
    hours = points.groupBy("asset_id", "hour").agg(
        F.sum(held).alias("micros"), F.sum(F.col("watts") * held).alias("work"),
        F.min("start").alias("first"), F.max("start").alias("last"), F.max_by("watts", "start").alias("watts"))
    following = F.lead("first").over(Window.partitionBy("asset_id").orderBy("hour"))
    end, covered = F.col("end"), F.col("covered")
    after_last = F.when(end.isNotNull(), F.least(end, (covered + 1) * HOUR_MICROS)
                        - F.greatest("last", covered * HOUR_MICROS)).otherwise(0)
    own = covered == hour
    return (hours.withColumn("end", following)
            .withColumn("end", F.when(end - F.col("last") <= gap, end))
            .withColumn("covered", F.explode(F.sequence(hour, F.coalesce(F.floor((end - 1) / HOUR_MICROS), hour))))
            .groupBy("asset_id", "covered")
            .agg(F.sum(after_last + F.coalesce(F.when(own, F.col("micros")), F.lit(0))).alias("micros"),
                 F.sum(F.col("watts") * after_last + F.coalesce(F.when(own, F.col("work")), F.lit(0.0))).alias("work"))
            .where(F.col("micros") > 0)
            .select("asset_id", F.timestamp_micros(covered * HOUR_MICROS).alias("hour"),
                    _seconds(F.col("micros"), 10).alias("covered_seconds"),
                    (F.col("work") / (1000.0 * HOUR_MICROS)).alias("energy_kwh")))


def asset_reliability(silver: DataFrame) -> DataFrame:
    """Failures, down and up time, and their means for every asset.

    An asset is down from a time at which any of its readings has the mode
    ``Fault`` until its next time without one.  Returns asset_id, failures,
    downtime_seconds, uptime_seconds, mean_repair_hours,
    mean_hours_between_failures (both null without failures) and availability
    (null if the asset was seen at one time only).
    """
    states = (silver.where(F.col("event_time").isNotNull() & F.col("operating_mode").isNotNull())
              .groupBy("asset_id", "event_time").agg(F.bool_or(F.col("operating_mode") == "Fault").alias("down")))
    lasted = F.coalesce(F.unix_micros("next.time") - F.unix_micros("event_time"), F.lit(0))
    fails = ~F.col("down") & F.coalesce("next.value", F.lit(False))
    totals = (with_next(states, "asset_id", "event_time", "down").groupBy("asset_id")
              .agg((F.count_if(fails) + F.min_by("down", "event_time").cast("long")).alias("failures"),
                   F.sum(F.when(F.col("down"), lasted).otherwise(0)).alias("down"),
                   F.sum(F.when(F.col("down"), 0).otherwise(lasted)).alias("up")))
    per_failure = F.col("failures").cast("double") * HOUR_MICROS
    return totals.select(
        "asset_id", "failures", _seconds(F.col("down"), 20).alias("downtime_seconds"),
        _seconds(F.col("up"), 20).alias("uptime_seconds"),
        F.try_divide("down", per_failure).alias("mean_repair_hours"),
        F.try_divide("up", per_failure).alias("mean_hours_between_failures"),
        F.try_divide("up", F.col("up") + F.col("down")).alias("availability"))
