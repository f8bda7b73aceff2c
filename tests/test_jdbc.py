"""Checks of the warehouse export that run before any connection is made."""

import pytest

from wattlake.sources.jdbc import write_table

TARGET = ["energy_id", "time_id", "site_id", "building_id", "asset_id", "energy_kwh",
          "updated_at"]
URL = "jdbc:unreachable://nowhere/warehouse"  # never contacted: the checks fail first


def test_unknown_source_column_is_an_error(spark):
    df = spark.createDataFrame([("e", 1, "extra")], "energy_id string, time_id bigint, date string")
    with pytest.raises(ValueError, match="date"):
        write_table(df, URL, "fact_energy", columns=TARGET)


def test_mode_must_be_append_or_overwrite(spark):
    df = spark.createDataFrame([("e", 1)], "energy_id string, time_id bigint")
    with pytest.raises(ValueError, match="mode"):
        write_table(df, URL, "fact_energy", mode="ignore", columns=TARGET)
