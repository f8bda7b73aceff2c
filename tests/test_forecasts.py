"""Forecasts are compared with what came after the cutoff, and with simple guesses."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from wattlake.operators import forecasts
from wattlake.plans import queries

CUTOFF, WEEK = queries.FORECAST_FROM, timedelta(days=7)
SIZES = ["sf0.01", "sf0.1"]


@pytest.mark.parametrize("size", SIZES)
def test_fault_forecast_beats_last_weeks_share(spark, data_root, size):
    folder = f"{data_root}/{size}"
    events = queries.lakehouse_for(spark, folder).star()["fact_event"].where("event_type = 'Fault'")

    def failing(start):
        at = F.col("ingestion_timestamp")
        return {r[0] for r in events.where((at >= F.lit(start)) & (at < F.lit(start + WEEK))).select("asset_id").distinct().collect()}

    rows = queries.asset_fault_forecast(spark, folder).collect()
    assert len(rows) == queries.lakehouse_for(spark, folder).table("dim_asset").count()
    assert all(0 <= r.fault_probability <= 1 for r in rows)
    before, after = failing(CUTOFF - WEEK), failing(CUTOFF)
    share = sum(r.asset_id in before for r in rows) / len(rows)
    error = sum((r.fault_probability - (r.asset_id in after)) ** 2 for r in rows)
    guess = sum((share - (r.asset_id in after)) ** 2 for r in rows)
    print(size, error / len(rows), guess / len(rows))
    assert error < 0.85 * guess


@pytest.mark.parametrize("size", SIZES)
def test_energy_forecast_beats_the_sites_mean(spark, data_root, size):
    folder = f"{data_root}/{size}"
    totals = {(r.site_id, r.date): float(r[2]) for r in queries.site_daily_energy_all_sites(spark, folder).collect() if r[2] is not None}
    rows = queries.site_energy_forecast(spark, folder).collect()
    assert len(rows) == 7 * len({r.site_id for r in rows}) and all(r.forecast_energy >= 0 for r in rows)
    error = guess = 0
    for r in rows:
        past = [t for (site, day), t in totals.items() if site == r.site_id and day < CUTOFF.date()]
        if (r.site_id, r.date) in totals and past:
            error += abs(totals[r.site_id, r.date] - r.forecast_energy)
            guess += abs(totals[r.site_id, r.date] - sum(past) / len(past))
    print(size, error, guess)
    assert error < 0.9 * guess


def test_later_messages_change_nothing(spark, data_root):
    lake = queries.lakehouse_for(spark, f"{data_root}/sf0.01")
    star, silver = lake.star(), lake.table("silver")
    early = F.col("ingestion_timestamp") < F.lit(CUTOFF)

    def both(whole, cut):
        return sorted(map(tuple, whole.collect())), sorted(map(tuple, cut.collect()))

    whole, cut = both(*[forecasts.asset_fault_forecast(star["dim_asset"], events, readings, CUTOFF) for events, readings in (
        (star["fact_event"], star["fact_telemetry"]), (star["fact_event"].where(early), star["fact_telemetry"].where(early)))])
    assert [r[0] for r in whole] == [r[0] for r in cut]
    assert [r[1] for r in whole] == pytest.approx([r[1] for r in cut], abs=1e-9)
    whole, cut = both(*[forecasts.site_energy_forecast(s, CUTOFF) for s in (silver, silver.where(early))])
    assert whole == cut


def test_without_any_past(spark, data_root):
    star = queries.lakehouse_for(spark, f"{data_root}/sf0.001").star()
    nothing = forecasts.asset_fault_forecast(star["dim_asset"], star["fact_event"].limit(0), star["fact_telemetry"].limit(0), CUTOFF)
    assert {r.fault_probability for r in nothing.collect()} == {0.0}
    silver = queries.lakehouse_for(spark, f"{data_root}/sf0.001").table("silver")
    assert forecasts.site_energy_forecast(silver.limit(0), CUTOFF).count() == 0
