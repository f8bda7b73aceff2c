"""The lakehouse: bronze, silver, gold and the star schema as stored tables.

``build_lakehouse`` runs the whole batch pipeline from the raw logs and
registers once per table:

    telemetry_log -> bronze -> silver (by date) -> gold (hourly by date, daily,
    environment) -> fact_energy;  silver -> fact_telemetry;
    event_log -> fact_event;  metadata_log + placements -> dim_asset;
    placements + sites -> dim_site, dim_building;  readings + events -> dim_time

Each layer is written and read back before the next, which cuts lineage,
lets every report read small column-pruned parquet instead of re-decoding
JSON, and lets a failed job restart from the last written layer.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import bronze as bronze_ops
from wattlake.operators import gold as gold_ops
from wattlake.operators import silver as silver_ops
from wattlake.operators import warehouse as wh
from wattlake.schemas import (
    BRONZE_SCHEMA, FACT_EVENT_COLUMNS, FACT_EVENT_SCHEMA, FACT_TELEMETRY_COLUMNS, FACT_TELEMETRY_SCHEMA,
    HOURLY_SCHEMA, INGESTION_DATE, SILVER_COLUMNS, SILVER_SCHEMA, SOURCE_COLUMNS, as_utc,
)
from wattlake.sources.batches import is_batch_table, read_batches
from wattlake.sources.logs import read_topic_log, table_path
from wattlake.sources.tables import overwrite_table, read_table

# Silver and gold are partitioned by event date, so late data rewrites only its
# dates; facts by ingestion date, so reports on recent days read only those.
PARTITIONS = {"silver": ["date"], "gold/hourly_energy": ["date"],
              "fact_telemetry": [INGESTION_DATE], "fact_event": [INGESTION_DATE]}
# Columns each file of a fact is sorted by, so lookups by asset or site
# read only the row groups that hold it.
SORTED_BY = {"fact_telemetry": ["asset_id", "ingestion_timestamp"],
             "fact_energy": ["site_id", "time_id"],
             "fact_event": ["asset_id", "ingestion_timestamp"]}
SCHEMAS = {"bronze": BRONZE_SCHEMA, "silver": SILVER_SCHEMA,
           "gold/hourly_energy": HOURLY_SCHEMA}
FACT_SCHEMAS = {"fact_telemetry": FACT_TELEMETRY_SCHEMA, "fact_event": FACT_EVENT_SCHEMA}
COLUMNS = {"fact_telemetry": FACT_TELEMETRY_COLUMNS, "fact_event": FACT_EVENT_COLUMNS,
           "silver": SOURCE_COLUMNS + SILVER_COLUMNS,
           "gold/hourly_energy": [f.name for f in HOURLY_SCHEMA.fields]}

STAR_TABLES = ["dim_site", "dim_building", "dim_asset", "dim_time", "fact_telemetry",
               "fact_energy", "fact_event"]


@dataclass
class Lakehouse:
    """Stored tables under one root folder.

    With ``on_demand`` a table that has not been written yet is built, with
    the tables it depends on, the first time it is read (see ``BUILD_STEPS``);
    otherwise tables are only what jobs wrote.  ``fmt`` is the table format
    ("parquet", or "delta" where its connector is installed).
    """

    spark: SparkSession
    root: str
    raw_dir: str
    as_of: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    on_demand: bool = False
    fmt: str = "parquet"
    _built: set = field(default_factory=set, repr=False)
    _lock: threading.RLock = field(default_factory=threading.RLock, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ensure(self, name: str) -> None:
        """Build ``name`` (and what it reads) unless it is already written."""
        if not self.on_demand or name in self._built or name not in BUILD_STEPS:
            return
        with self._lock:
            if name in self._built:
                return
            needs, build = BUILD_STEPS[name]
            for dependency in needs:
                self.ensure(dependency)
            self._store(name, build(self))

    def _store(self, name: str, df: DataFrame) -> None:
        if name in FACT_SCHEMAS:
            df = df.withColumn(INGESTION_DATE, F.to_date("ingestion_timestamp"))
        overwrite_table(df, self.path(name), partition_by=PARTITIONS.get(name),
                        sort_within=SORTED_BY.get(name), fmt=self.fmt)
        self._built.add(name)

    def raw(self, name: str) -> DataFrame:
        """A raw input table (topic log or register)."""
        if not self.raw_dir:
            raise ValueError(f"a stored lakehouse has no {name}; run this job on the raw tables")
        if name.endswith("_log"):
            return read_topic_log(self.spark, table_path(self.raw_dir, name))
        return self.spark.read.parquet(table_path(self.raw_dir, name))

    def table(self, name: str) -> DataFrame:
        self.ensure(name)
        if name in SCHEMAS and is_batch_table(self.spark, self.path(name)):  # filled by a stream
            return read_batches(self.spark, self.path(name), SCHEMAS[name])
        return read_table(self.spark, self.path(name), schema=SCHEMAS.get(name) or FACT_SCHEMAS.get(name),
                          columns=COLUMNS.get(name), fmt=self.fmt)

    def ingested_since(self, name: str, as_of: datetime, window: timedelta) -> DataFrame:
        """The part of a fact that was ingested within ``window`` before ``as_of``, or
        later, in whole days; folders of earlier days are not read.  Of tables stored
        without these folders, this is every row."""
        self.ensure(name)
        first = (as_utc(as_of) - window).astimezone(timezone.utc).date()
        day = F.col(INGESTION_DATE)
        return (read_table(self.spark, self.path(name), schema=FACT_SCHEMAS[name], fmt=self.fmt)
                .where(day.isNull() | (day >= F.lit(first))).select(*COLUMNS[name]))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self._store(name, df)
        return self.table(name)

    def star(self) -> "StarTables":
        return StarTables(self)


class StarTables(Mapping):
    """The seven star-schema tables of a lakehouse, each read (and, on
    demand, built) only when a report asks for it."""

    def __init__(self, lake: Lakehouse):
        self._lake = lake

    def __getitem__(self, name: str) -> DataFrame:
        if name not in STAR_TABLES:
            raise KeyError(name)
        return self._lake.table(name)

    def __iter__(self):
        return iter(STAR_TABLES)

    def __len__(self) -> int:
        return len(STAR_TABLES)


def time_of_key(time_id: str = "time_id"):
    """The instant named by a yyyyMMddHHmm key."""
    return F.to_timestamp(F.lpad(F.col(time_id).cast("string"), 12, "0"), "yyyyMMddHHmm")


def _dim_time_of_facts(lake: Lakehouse) -> DataFrame:
    # Every timed silver reading is a fact_telemetry row with its minute key,
    # so the narrow key columns of the two facts give all observed minutes.
    times = (lake.table("fact_telemetry").select(time_of_key().alias("t"))
             .union(lake.table("fact_event").select(time_of_key().alias("t"))))
    return wh.minute_rows(times)


# What each stored table reads and how it is computed.
BUILD_STEPS = {
    "bronze": ((), lambda lake: bronze_ops.bronze_rows(lake.raw("telemetry_log"))),
    "silver": (("bronze",), lambda lake: silver_ops.silver_rows(lake.table("bronze"))),
    "gold/hourly_energy": (("silver",), lambda lake: gold_ops.hourly_energy(
        lake.table("silver"), lake.as_of)),
    "gold/daily_utilization": (("silver",), lambda lake: gold_ops.daily_utilization(
        lake.table("silver"), lake.as_of)),
    "gold/avg_environment": (("silver",), lambda lake: gold_ops.avg_environment(
        lake.table("silver"), lake.as_of)),
    "dim_site": ((), lambda lake: wh.dim_site(lake.raw("placements"), lake.raw("sites"),
                                              lake.as_of)),
    "dim_building": ((), lambda lake: wh.dim_building(lake.raw("placements"), lake.as_of)),
    "dim_asset": ((), lambda lake: wh.dim_asset(lake.raw("metadata_log"),
                                                lake.raw("placements"), lake.as_of)),
    "fact_event": ((), lambda lake: wh.fact_event(lake.raw("event_log"))),
    "fact_telemetry": (("silver",), lambda lake: wh.fact_telemetry(lake.table("silver"))),
    "fact_energy": (("gold/hourly_energy",), lambda lake: wh.fact_energy(
        lake.table("gold/hourly_energy"), lake.as_of)),
    "dim_time": (("fact_telemetry", "fact_event"), _dim_time_of_facts),
}


def build_bronze(lake: Lakehouse) -> DataFrame:
    return lake.write("bronze", bronze_ops.bronze_rows(lake.raw("telemetry_log")))


def build_silver(lake: Lakehouse) -> DataFrame:
    return lake.write("silver", silver_ops.silver_rows(lake.table("bronze")))


def build_gold(lake: Lakehouse) -> DataFrame:
    silver = lake.table("silver")
    lake.write("gold/daily_utilization", gold_ops.daily_utilization(silver, lake.as_of))
    lake.write("gold/avg_environment", gold_ops.avg_environment(silver, lake.as_of))
    return lake.write("gold/hourly_energy", gold_ops.hourly_energy(silver, lake.as_of))


def build_registers_and_events(lake: Lakehouse) -> None:
    """The tables that do not depend on telemetry: three dimensions and
    fact_event."""
    placements = lake.raw("placements")
    lake.write("dim_site", wh.dim_site(placements, lake.raw("sites"), lake.as_of))
    lake.write("dim_building", wh.dim_building(placements, lake.as_of))
    lake.write("dim_asset", wh.dim_asset(lake.raw("metadata_log"), placements, lake.as_of))
    lake.write("fact_event", wh.fact_event(lake.raw("event_log")))


def build_telemetry_facts(lake: Lakehouse) -> None:
    """fact_telemetry, fact_energy and dim_time, once silver, gold and
    fact_event are written."""
    lake.write("fact_telemetry", wh.fact_telemetry(lake.table("silver")))
    lake.write("fact_energy", wh.fact_energy(lake.table("gold/hourly_energy"), lake.as_of))
    lake.write("dim_time", _dim_time_of_facts(lake))


def build_star(lake: Lakehouse) -> StarTables:
    build_registers_and_events(lake)
    build_telemetry_facts(lake)
    return lake.star()


def build_lakehouse(spark: SparkSession, raw_dir: str, root: str,
                    as_of: datetime | None = None) -> Lakehouse:
    """Run the whole batch pipeline from ``raw_dir`` into ``root``.

    The register and event tables do not depend on telemetry, so their jobs
    are submitted from a second thread while the telemetry chain runs; Spark
    schedules the two job streams side by side on the same executors.
    """
    lake = Lakehouse(spark, root, raw_dir, as_of or datetime.now(timezone.utc))
    with ThreadPoolExecutor(max_workers=1) as pool:
        side = pool.submit(build_registers_and_events, lake)
        build_bronze(lake)
        build_silver(lake)
        build_gold(lake)
        side.result()
    build_telemetry_facts(lake)
    return lake
