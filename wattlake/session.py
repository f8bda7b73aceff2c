"""Session setup and the shared work folder.

All time logic in the library works in UTC: event dates, hour buckets and
minute keys are UTC values, so every job pins the session time zone to UTC.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# One folder name per Python process, so separate runs never share state.
RUN_ID = uuid.uuid4().hex[:12]
_lock = threading.Lock()
# Files of different partition values that one task may write at a time.
OPEN_FILES = 16

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "wattlake",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make the session read and write wall-clock values in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks that hold few partition values write them without sorting first.

    A task with more than ``OPEN_FILES`` values sorts the rest of its rows.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    The cluster names this folder; it is only set here when it is unset, which
    happens in local test sessions.
    """
    with _lock:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="wattlake-checkpoints-")
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for this process's tables and stream checkpoints."""
    return "/".join([shared_folder(spark), f"wattlake-{RUN_ID}", *parts])


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder no earlier call has used, for one job's outputs."""
    return run_folder(spark, f"{name}-{uuid.uuid4().hex[:8]}")
