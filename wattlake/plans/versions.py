"""Lakehouses that are stored as whole versions under one root.

:func:`rebuild_lakehouse` writes all twelve tables aside and then renames their
folder to the next version, in one step.  Until then, and if a run stops halfway,
readers get the version before; a process that reads an old version keeps it.
One rebuild runs at a time, whichever process starts it.

Versions stay until the storage's own rules remove them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.plans.lakehouse import BUILD_STEPS, Lakehouse, build_lakehouse
from wattlake.sources.batches import folder_names, hadoop_path, publish
from wattlake.streaming.lease import SILENCE, sole_owner

VERSION = "version-"


def newest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version under ``root``, if there is any."""
    names = [n for n in folder_names(spark, root) if n.startswith(VERSION)]
    return f"{root}/{max(names)}" if names else None


def stored_lakehouse(spark: SparkSession, root: str) -> Lakehouse | None:
    """The newest stored version, for reading only."""
    folder = newest_version(spark, root.rstrip("/"))
    return Lakehouse(spark, folder, raw_dir="") if folder else None


def rebuild_lakehouse(spark: SparkSession, raw_dir: str, root: str, as_of: datetime | None = None,
                      silence: float = SILENCE) -> Lakehouse:
    """Build all tables from the raw logs and registers as the next version.

    Raises LeaseTaken if another rebuild is running.
    """
    root = root.rstrip("/")
    building = f"{root}/_building-{uuid.uuid4().hex}"
    folder, fs = hadoop_path(spark, building)
    with sole_owner(spark, f"{root}/_rebuild", silence) as lease:
        try:
            build_lakehouse(spark, raw_dir.rstrip("/"), building, as_of or datetime.now(timezone.utc))
            lease.check()
            last = newest_version(spark, root)
            number = int(last.rpartition("-")[2]) + 1 if last else 1
            publish(spark, building, f"{root}/{VERSION}{number:010d}")
        finally:
            if fs.exists(folder):  # not published: what was written just now goes
                fs.delete(folder, True)
    return stored_lakehouse(spark, root)


def table_sizes(lake: Lakehouse) -> DataFrame:
    """Rows of every stored table: table_name and row_count."""
    counts = [lake.table(name).agg(F.count("*").alias("row_count"))
              .select(F.lit(name.rpartition("/")[2]).alias("table_name"), "row_count") for name in BUILD_STEPS]
    return reduce(DataFrame.union, counts)
