"""Warehouse tables over a JDBC connection.

``write_table`` exports a DataFrame with an explicit column list: every
source column must exist in the target, so a mismatch fails before any row
is written instead of being dropped silently.  Overwrite truncates the
target, keeping its definition (types, keys, indexes), rather than dropping
and re-creating it.  ``read_ranges`` scans a table in parallel ranges of a
numeric column; Spark's range partitioning leaves the first range open
below (and takes nulls) and the last open above, so every row is read
exactly once whatever the bounds.  Connection options, including
credentials, come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MODES = ("append", "overwrite")


def target_columns(spark: SparkSession, url: str, table: str, options: dict) -> list[str]:
    """Column names of an existing target table (reads no rows)."""
    return spark.read.jdbc(url, table, properties=options).columns


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                options: dict | None = None, columns: list[str] | None = None) -> None:
    """Append to or replace ``table`` with the rows of ``df``."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    options = dict(options or {})
    known = columns or target_columns(df.sparkSession, url, table, options)
    lowered = {c.lower() for c in known}
    unknown = [c for c in df.columns if c.lower() not in lowered]
    if unknown:
        raise ValueError(f"columns missing from {table}: {', '.join(unknown)}")
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                partitions: int, options: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``.

    Filters applied to the result are pushed to the database and act as on
    the full table.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(options or {}))
