"""Constraint audit of the star schema.

The lake has no database to enforce keys, so the audit counts violations
instead: primary keys and the dim_time unique key (rows minus distinct
non-null key values), not-null columns, and foreign keys (rows whose non-null
value has no exact match in the parent; a null passes).  Each check is an
aggregate or an anti join on one or two columns, so scans read only those.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (child table, column, parent table, parent key)
FOREIGN_KEYS = [
    ("dim_building", "site_id", "dim_site", "site_id"),
    ("dim_asset", "building_id", "dim_building", "building_id"),
    ("fact_telemetry", "time_id", "dim_time", "time_id"),
    ("fact_telemetry", "site_id", "dim_site", "site_id"),
    ("fact_telemetry", "building_id", "dim_building", "building_id"),
    ("fact_telemetry", "asset_id", "dim_asset", "asset_id"),
    ("fact_energy", "time_id", "dim_time", "time_id"),
    ("fact_energy", "site_id", "dim_site", "site_id"),
    ("fact_energy", "building_id", "dim_building", "building_id"),
    ("fact_energy", "asset_id", "dim_asset", "asset_id"),
    ("fact_event", "time_id", "dim_time", "time_id"),
    ("fact_event", "asset_id", "dim_asset", "asset_id"),
]

PRIMARY_KEYS = [
    ("dim_site", "site_id"), ("dim_building", "building_id"), ("dim_asset", "asset_id"),
    ("dim_time", "time_id"), ("fact_telemetry", "telemetry_id"),
    ("fact_energy", "energy_id"), ("fact_event", "event_id"),
]


def _row(table: str, constraint: str, violations) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"),
                             F.lit(constraint).alias("constraint_name"),
                             F.col("violations").cast("bigint").alias("violations"))


def _foreign_keys(tables: Mapping[str, DataFrame], child: str) -> DataFrame:
    """Orphan counts of all foreign keys of one table, in one pass over it.

    The table's key columns are unpivoted into (fk, value) pairs and counted
    per distinct pair (combined map-side, so a value held by a large share of
    the rows becomes one row), then anti-joined once with the parents' keys.
    """
    checks = [(col, parent, key) for c, col, parent, key in FOREIGN_KEYS if c == child]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(col).alias("fk"), F.col(col).cast("string").alias("k"))
        for col, _, _ in checks]))
    values = (tables[child].select(pairs.alias("p")).select("p.*")
              .where(F.col("k").isNotNull())
              .groupBy("fk", "k").agg(F.count(F.lit(1)).alias("n")))
    keys = reduce(DataFrame.unionByName, [
        tables[parent].where(F.col(key).isNotNull())
        .select(F.lit(col).alias("fk"), F.col(key).cast("string").alias("k"))
        for col, parent, key in checks]).distinct()
    orphans = values.join(keys, ["fk", "k"], "left_anti").agg(*[
        F.coalesce(F.sum(F.when(F.col("fk") == col, F.col("n"))), F.lit(0)).alias(col)
        for col, _, _ in checks])
    entries = F.array(*[
        F.struct(F.lit(child).alias("table_name"), F.lit(f"fk_{col}").alias("constraint_name"),
                 F.col(col).cast("bigint").alias("violations"))
        for col, _, _ in checks])
    return orphans.select(F.inline(entries))


def constraint_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table_name, constraint_name) with its violation count."""
    rows = []
    for table, key in PRIMARY_KEYS:
        # Keys hardly repeat, so equal ones meet before they are counted, not after
        # each task has filled its memory with keys of its own.
        counts = tables[table].select(key).repartition(key).agg(
            (F.count(F.lit(1)) - F.count_distinct(key)).alias("violations"))
        rows.append(_row(table, "primary_key", counts))
    time_checks = tables["dim_time"].agg(
        (F.count(F.lit(1)) - F.count_distinct("date", "hour", "minute")).alias("u"),
        F.count_if(F.col("date").isNull()).alias("d"),
        F.count_if(F.col("hour").isNull()).alias("h"))
    rows.append(time_checks.select(F.inline(F.array(*[
        F.struct(F.lit("dim_time").alias("table_name"), F.lit(name).alias("constraint_name"),
                 F.col(c).cast("bigint").alias("violations"))
        for name, c in (("unique_date_hour_minute", "u"), ("not_null_date", "d"),
                        ("not_null_hour", "h"))]))))
    children = list(dict.fromkeys(child for child, *_ in FOREIGN_KEYS))
    for child in children:
        rows.append(_foreign_keys(tables, child))
    return reduce(DataFrame.unionByName, rows)
