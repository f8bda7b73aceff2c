"""Bronze and silver as chained streams, run by one process at a time.

The bronze stream reads a topic log from its first record, decodes and flags
every message and appends it to the bronze table; replayed records (same
partition and offset) are told by the ranges of offsets taken in so far.  The
silver stream reads bronze as a file stream and appends valid readings.  Both
checkpoint their progress, so a restart resumes where the last committed
batch ended: nothing is lost or repeated.

Where several processes may try to run the streams, start them with
:func:`ensure_streams`: it takes a lease, and every micro-batch checks it before
its rows are published.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattlake.operators.bronze import decode_telemetry, flag_validity
from wattlake.operators.silver import silver_rows
from wattlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SOURCE_COLUMNS
from wattlake.sources.batches import append_batches, stream_batches
from wattlake.sources.logs import stream_topic_log
from wattlake.streaming.lease import SILENCE, Lease, LeaseLost
from wattlake.streaming.replays import write_new_messages

BRONZE_TRIGGER = "10 seconds"
SILVER_TRIGGER = "30 seconds"
POLL_SECONDS = 1
# Leases of the streams this process runs, by checkpoint folder.
_leases: dict[str, Lease] = {}


@dataclass(frozen=True)
class MedallionPaths:
    """Where the streams read, write and checkpoint."""

    telemetry_log: str
    bronze: str
    silver: str
    checkpoints: str
    spread_log: bool = False

    @classmethod
    def under(cls, telemetry_log: str, root: str, spread_log: bool = False,
              ) -> "MedallionPaths":
        """Tables and checkpoints under ``root``; ``spread_log`` deals each
        micro-batch of the log over all cores before decoding (for logs
        stored as a few large files)."""
        return cls(telemetry_log, f"{root}/bronze", f"{root}/silver", f"{root}/_checkpoints",
                   spread_log)

    def query_name(self, stream: str) -> str:
        """A name that identifies this stream by its checkpoint folder."""
        digest = hashlib.sha1(self.checkpoints.encode()).hexdigest()[:10]
        return f"{stream}-{digest}"


def start_bronze_stream(spark: SparkSession, paths: MedallionPaths,
                        trigger: str = BRONZE_TRIGGER, available_now: bool = False,
                        max_files_per_trigger: int | None = None,
                        query_name: str | None = None,
                        source: DataFrame | None = None,
                        exactly_once: bool = False,
                        guard: Callable[[], None] | None = None) -> StreamingQuery:
    """Start the bronze stream.

    The stream reads the stored log at ``paths.telemetry_log`` unless
    ``source`` gives another streaming log, such as ``kafka_topic_stream``.

    The ranges of offsets read from a stored log are kept, so a replayed record
    is dropped and a late message kept, however late they come.  A checkpointed
    ``source`` that delivers each record once, such as a broker's topic, needs no
    such state: pass it with ``exactly_once``.
    """
    query_name = query_name or paths.query_name("bronze")
    log = source if source is not None else stream_topic_log(
        spark, paths.telemetry_log, max_files_per_trigger, spread=paths.spread_log)
    rows = flag_validity(decode_telemetry(log)).select(*SOURCE_COLUMNS, *BRONZE_COLUMNS)
    write = None if exactly_once else write_new_messages(paths.bronze, f"{paths.checkpoints}/bronze-offsets", guard)
    return append_batches(rows, paths.bronze, f"{paths.checkpoints}/bronze", trigger=trigger,
                          available_now=available_now, query_name=query_name, guard=guard, write=write)


def start_silver_stream(spark: SparkSession, paths: MedallionPaths,
                        trigger: str = SILVER_TRIGGER, available_now: bool = False,
                        max_files_per_trigger: int | None = None,
                        query_name: str | None = None,
                        writers_per_date: int | None = None,
                        guard: Callable[[], None] | None = None) -> StreamingQuery:
    """Start the silver stream; each date of a micro-batch is written by up to
    ``writers_per_date`` tasks, by default as many as the cluster runs at once."""
    query_name = query_name or paths.query_name("silver")
    writers = writers_per_date or spark.sparkContext.defaultParallelism
    bronze = stream_batches(spark, paths.bronze, BRONZE_SCHEMA, max_files_per_trigger)
    # Group each micro-batch by date before the date-partitioned sink, so a
    # batch writes a few files per date instead of one per task and date; a
    # hash of the message key spreads each date over its writers,
    # so a backlog of one date never lands in a single task.
    salt = F.pmod(F.xxhash64("topic_partition", "topic_offset"), F.lit(writers))
    silver = silver_rows(bronze).repartition(F.col("date"), salt)
    return append_batches(silver, paths.silver, f"{paths.checkpoints}/silver", trigger=trigger,
                          available_now=available_now, query_name=query_name,
                          partition_by=["date"], guard=guard)


def running(spark: SparkSession, name: str) -> StreamingQuery | None:
    for query in spark.streams.active:
        if query.name == name:
            return query
    return None


def await_caught_up(query: StreamingQuery) -> None:
    """Return once a running stream has taken in what had arrived before the call.

    That is when it finds no new data, or when a micro-batch that began after
    the call has ended; so the wait ends even if data never stops arriving.  A
    stream that limits its micro-batches may then have some of it still ahead.
    """
    called = datetime.now(timezone.utc)
    idle = threading.Thread(target=query.processAllAvailable, daemon=True)
    idle.start()
    while idle.is_alive():
        idle.join(POLL_SECONDS)
        last = query.lastProgress
        if last and datetime.fromisoformat(last["timestamp"]) > called:
            break
    error = query.exception()
    if error:
        raise error


def _own(spark: SparkSession, paths: MedallionPaths, silence: float) -> Lease | None:
    """This process's lease on the streams, taken if nobody else has it."""
    lease = _leases.get(paths.checkpoints)
    if lease:
        try:
            lease.check()
            return lease
        except LeaseLost:
            stop_streams(spark, paths)
    lease = Lease.take(spark, f"{paths.checkpoints}/owner", silence)
    if lease:
        _leases[paths.checkpoints] = lease
    return lease


def ensure_streams(spark: SparkSession, paths: MedallionPaths, available_now: bool = False,
                   silence: float = SILENCE) -> list[StreamingQuery]:
    """Start the bronze and silver streams unless they are already running.

    If another process runs them, nothing is started and the result is empty;
    after that process has been silent for ``silence`` seconds, a call takes over.

    With ``available_now`` the call returns once both have processed the
    input available now: a stream it starts runs with the available-now
    trigger and is awaited; a stream already running (for example with its
    processing-time trigger) is left running and waited on until it has
    caught up with the moment of the call.  Bronze is settled before silver,
    so silver sees all of it.
    """
    lease = _own(spark, paths, silence)
    if lease is None:
        return []
    started = []
    try:
        for stream, start in (("bronze", start_bronze_stream), ("silver", start_silver_stream)):
            query = running(spark, paths.query_name(stream))
            if query is None:
                query = start(spark, paths, available_now=available_now, guard=lease.check)
                started.append(query)
                if available_now:
                    query.awaitTermination()
            elif available_now:
                await_caught_up(query)
    finally:
        if not any(q.isActive for q in started) and not any(
                running(spark, paths.query_name(s)) for s in ("bronze", "silver")):
            _leases.pop(paths.checkpoints).release()
    return started


def stop_streams(spark: SparkSession, paths: MedallionPaths) -> None:
    """Stop this process's streams and let another process run them."""
    for stream in ("bronze", "silver"):
        query = running(spark, paths.query_name(stream))
        if query is not None:
            query.stop()
    lease = _leases.pop(paths.checkpoints, None)
    if lease:
        lease.release()
