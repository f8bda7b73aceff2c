"""Star-schema loads fed by streams.

* fact_event: the first arrival of each event id wins, whichever batch it
  came in; a ``min_by`` aggregation keyed by event id keeps the winner in
  state across batches and restarts.
* dim_asset: the newest metadata message per asset wins; ``max_by`` keyed by
  asset id, merged into the table through the upsert changelog.
* fact_telemetry: timed silver readings appended as they arrive.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattlake.operators import warehouse as wh
from wattlake.schemas import SILVER_SCHEMA
from wattlake.schemas import FACT_EVENT_COLUMNS
from wattlake.sources.batches import stream_batches
from wattlake.sources.logs import stream_topic_log
from wattlake.sources.tables import append_stream
from wattlake.streaming.changelog import read_latest, start_upsert_stream

EVENT_FIELDS = ["timestamp", "asset_id", "event_type", "severity", "message", "arrival_ts",
                "topic_partition", "topic_offset"]
METADATA_FIELDS = ["asset_name", "asset_type", "manufacturer", "installation_date",
                   "arrival_ts", "topic_partition", "topic_offset"]


def start_fact_event_stream(spark: SparkSession, event_log: str, out_path: str,
                            checkpoint: str, trigger: str | None = "10 seconds",
                            available_now: bool = False, spread: bool = False,
                            ) -> StreamingQuery:
    log = stream_topic_log(spark, event_log, spread=spread)
    first = wh.first_events(wh.decode_events(log))
    return start_upsert_stream(first, out_path, checkpoint, trigger=trigger,
                               available_now=available_now, query_name="fact_event")


def read_fact_event(spark: SparkSession, out_path: str) -> DataFrame:
    first = read_latest(spark, out_path, ["event_id"], EVENT_FIELDS)
    return wh.event_rows(first).select(*FACT_EVENT_COLUMNS)


def start_dim_asset_stream(spark: SparkSession, metadata_log: str, out_path: str,
                           checkpoint: str, trigger: str | None = "10 seconds",
                           available_now: bool = False, spread: bool = False,
                           ) -> StreamingQuery:
    log = stream_topic_log(spark, metadata_log, spread=spread)
    newest = wh.newest_metadata(wh.decode_metadata(log))
    return start_upsert_stream(newest, out_path, checkpoint, trigger=trigger,
                               available_now=available_now, query_name="dim_asset")


def read_dim_asset(spark: SparkSession, out_path: str, placements: DataFrame,
                   as_of: datetime) -> DataFrame:
    newest = read_latest(spark, out_path, ["asset_id"], METADATA_FIELDS)
    return wh.dim_asset_from_newest(newest, placements, as_of)


def start_fact_telemetry_stream(spark: SparkSession, silver_path: str, out_path: str,
                                checkpoint: str, trigger: str | None = "30 seconds",
                                available_now: bool = False) -> StreamingQuery:
    silver = stream_batches(spark, silver_path, SILVER_SCHEMA)
    return append_stream(wh.fact_telemetry(silver), out_path, checkpoint, trigger=trigger,
                         available_now=available_now, query_name="fact_telemetry")
