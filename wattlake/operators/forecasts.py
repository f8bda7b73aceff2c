"""Forecasts for the days after a cutoff, learned from what had arrived before it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators import gold
from wattlake.operators.warehouse import fact_energy
from wattlake.schemas import as_utc

SIGNS = ["faults", "other_events", "readings", "last_readings"]


def weekly_signs(fact_event: DataFrame, fact_telemetry: DataFrame, cutoff: datetime, days: int) -> DataFrame:
    """Events and readings of every asset in each period of ``days`` before the cutoff.

    ``period`` 1 is the last one.  ``last_readings`` are those of its last day,
    which tell assets that have stopped reporting.
    """
    age = (F.unix_micros(F.lit(as_utc(cutoff))) - F.unix_micros("ingestion_timestamp") - 1) / 86_400_000_000
    period = F.floor(age / days).cast("int") + 1
    fault = F.coalesce(F.col("event_type") == "Fault", F.lit(False)).cast("long")
    none = F.lit(0).cast("long")
    events = fact_event.select("asset_id", age.alias("age"), period.alias("period"), fault.alias("faults"),
                               (1 - fault).alias("other_events"), none.alias("readings"), none.alias("last_readings"))
    readings = fact_telemetry.select("asset_id", age.alias("age"), period.alias("period"), none.alias("faults"),
                                     none.alias("other_events"), F.lit(1).cast("long").alias("readings"),
                                     (F.pmod(age, F.lit(days)) < 1).cast("long").alias("last_readings"))
    return (events.unionByName(readings).where("asset_id IS NOT NULL AND age >= 0")
            .groupBy("asset_id", "period").agg(*[F.sum(c).alias(c) for c in SIGNS]))


def asset_fault_forecast(dim_asset: DataFrame, fact_event: DataFrame, fact_telemetry: DataFrame, cutoff: datetime,
                         days: int = 7, periods: int = 8) -> DataFrame:
    """Probability of every known asset to raise a Fault event within ``days`` of the cutoff.

    A logistic regression learns from the last ``periods`` periods before the
    cutoff how an asset's events and readings of one period foretell faults in the
    next.  Messages that arrived later change nothing.  Where the past has no
    example of both outcomes, all assets get the share seen so far.
    """
    signs = weekly_signs(fact_event, fact_telemetry, cutoff, days).where(F.col("period") <= periods + 1)
    after = signs.select("asset_id", (F.col("period") + 1).alias("period"), (F.col("faults") > 0).alias("fails"))
    examples = (signs.where("period > 1").join(after, ["asset_id", "period"], "left")
                .withColumn("label", F.coalesce("fails", F.lit(False)).cast("double")))
    columns = VectorAssembler(inputCols=[f"log_{c}" for c in SIGNS], outputCol="features")

    def prepared(frame: DataFrame) -> DataFrame:
        return columns.transform(frame.withColumns({f"log_{c}": F.log1p(F.coalesce(c, F.lit(0))) for c in SIGNS}))

    now = dim_asset.select("asset_id").join(signs.where("period = 1"), "asset_id", "left")
    share, kinds = examples.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        return now.select("asset_id", F.lit(float(share or 0)).alias("fault_probability"))
    model = LogisticRegression(regParam=0.01).fit(prepared(examples))
    return model.transform(prepared(now)).select(
        "asset_id", vector_to_array("probability")[1].alias("fault_probability"))


def site_energy_forecast(silver: DataFrame, cutoff: datetime, days: int = 7, history_days: int = 56) -> DataFrame:
    """Energy that every site is expected to report on each of the ``days`` after the cutoff.

    A site's level is its daily energy over the last ``history_days``, freed of
    the weekly rhythm that all sites share; the rhythm of the coming days is then
    put back.  Only readings of times before the cutoff that had arrived by then
    count.  A site without energy in that time gets 0.
    """
    limit = F.lit(as_utc(cutoff))
    past = silver.where((F.col("event_time") < limit) & (F.col("ingestion_timestamp") < limit))
    day = F.to_date(F.col("time_id").cast("string").substr(1, 8), "yyyyMMdd")
    recent = past.where(F.col("event_time") >= F.lit(as_utc(cutoff - timedelta(days=history_days))))
    totals = (fact_energy(gold.hourly_energy(recent, cutoff), cutoff).groupBy("site_id", day.alias("date"))
              .agg(F.sum("energy_kwh").cast("double").alias("total")).where("total IS NOT NULL"))

    def weekday(date: Column) -> Column:
        return F.dayofweek(date).alias("weekday")

    # Mean energy of all sites on a weekday, against that of an average day.
    by_day = totals.groupBy("date").agg(F.sum("total").alias("total"))
    rhythm = (by_day.groupBy(weekday(F.col("date"))).agg(F.avg("total").alias("mean"))
              .select("weekday", F.try_divide("mean", F.avg("mean").over(Window.partitionBy())).alias("factor")))
    level = (totals.withColumn("weekday", weekday(F.col("date"))).join(rhythm, "weekday").groupBy("site_id")
             .agg(F.try_divide(F.sum("total"), F.sum("factor")).alias("level")))
    dates = F.explode(F.sequence(F.lit(cutoff.date()), F.lit(cutoff.date() + timedelta(days=days - 1)))).alias("date")
    expected = F.col("level") * F.coalesce("factor", F.lit(1.0))
    return (past.select("site_id").distinct().select("site_id", dates).withColumn("weekday", weekday(F.col("date")))
            .join(level, "site_id", "left").join(rhythm, "weekday", "left")
            .select("site_id", "date", F.greatest(F.lit(0.0), F.coalesce(expected, F.lit(0.0))).alias("forecast_energy")))
