import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import SparkSession

from wattlake.schemas import LOG_SCHEMA


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="wattlake-tests-")
    session = (SparkSession.builder.master("local[4]").appName("wattlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wattlake-test-run-")


START = datetime(2026, 3, 1, 0, 0, 0)


def log_frame(spark, bodies, start=START, partition=0, first_offset=0, step_seconds=60):
    """A topic log with one record per body (str or bytes), in arrival order."""
    rows = []
    for i, body in enumerate(bodies):
        raw = body if isinstance(body, (bytes, bytearray)) else body.encode("utf-8")
        rows.append((partition, first_offset + i, start + timedelta(seconds=i * step_seconds),
                     bytearray(raw)))
    return spark.createDataFrame(rows, LOG_SCHEMA)
