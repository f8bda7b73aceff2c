"""Keys are shuffled before they are counted, message bodies are parsed once, and
stored keys take little room."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from wattlake.operators import bronze, constraints, durations, warehouse
from wattlake.sources.logs import read_topic_log, unique_messages
from wattlake.sources.tables import overwrite_table


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("shuffles") / "log.parquet")
    # Message bodies made up for this test.
    body = F.concat(F.lit('{"event_id":"e'), F.col("id"), F.lit('","asset_id":"a","site_id":"s","power_consumption":5,'
                    '"timestamp":"2026-03-01T10:20:30Z"}'))
    spark.range(20).select(
        F.lit(0).alias("topic_partition"), F.col("id").alias("topic_offset"),
        F.timestamp_seconds("id").alias("arrival_ts"), body.cast("binary").alias("value")).write.parquet(path)
    return read_topic_log(spark, path, spread=False)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def before_shuffle_by(df, key):
    """The plan from the scan to the first shuffle by ``key``."""
    below = plan(df).rpartition(f"Exchange hashpartitioning({key}#")[2]
    assert "Scan" in below
    return below.partition("Scan")[0]


def test_keys_meet_before_they_are_counted(spark, log, tmp_path):
    columns = dict.fromkeys(c for _, c, _, _ in constraints.FOREIGN_KEYS)
    keys = dict.fromkeys(k for _, k in constraints.PRIMARY_KEYS)
    values = [F.lit("x").alias(c) for c in dict.fromkeys([*columns, *keys, "date", "hour", "minute"])]
    log.select(*values).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    audit = constraints.constraint_audit({t: rows for t, _ in constraints.PRIMARY_KEYS})
    assert "Aggregate" not in before_shuffle_by(audit, "telemetry_id")
    found = {(r.table_name, r.constraint_name): r.violations for r in audit.collect()}
    assert found["fact_telemetry", "primary_key"] == 19


@pytest.mark.parametrize("decode", [bronze.decode_telemetry, warehouse.decode_events, warehouse.decode_metadata])
def test_a_filter_does_not_parse_the_body_again(log, decode):
    above, generator, below = plan(decode(log).where(F.col("asset_id") == "a")).partition("Generate")
    assert generator and "Filter (" in above and "Filter (" not in below


def test_minutes_and_hours_come_from_one_pass(log):
    rows = warehouse.minute_rows(log.select(F.col("arrival_ts").alias("t")))
    assert plan(rows).count("FileScan") == 1
    late = warehouse.minute_rows(log.select((F.col("arrival_ts") + F.expr("interval 7 minutes")).alias("t")))
    assert sorted(r.minute for r in late.collect()) == [0, 7]


def test_copies_of_a_message_meet_before_they_are_compared(log):
    assert "Aggregate" not in before_shuffle_by(unique_messages(log), "topic_partition")
    assert unique_messages(log.union(log)).count() == 20


def test_metered_energy_reads_and_moves_readings_once(log):
    silver = log.select(F.col("value").cast("string").alias("asset_id"), F.col("arrival_ts").alias("event_time"),
                        F.col("topic_offset").cast("double").alias("power_consumption"))
    text = plan(durations.metered_energy_hourly(silver))
    assert text.count("FileScan") == 1 and text.count("Exchange hashpartitioning") == 2


def test_a_task_may_hold_more_dates_than_it_keeps_files_open(spark, tmp_path):
    rows = spark.range(0, 400, 1, 1).select("id", (F.col("id") % 40).cast("string").alias("date"))
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    overwrite_table(rows, f"{tmp_path}/dates", partition_by=["date"])
    stored = spark.read.parquet(f"{tmp_path}/dates")
    assert stored.where(F.col("id") % 40 == F.col("date")).distinct().count() == stored.count() == 400
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_stored_hexadecimal_keys_take_half_their_length(spark, tmp_path):
    keys = spark.range(0, 20_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("energy_id"))
    overwrite_table(keys, f"{tmp_path}/keys")
    assert sum(f.stat().st_size for f in Path(tmp_path, "keys").glob("*.parquet")) < 20_000 * 40
    assert spark.read.parquet(f"{tmp_path}/keys").distinct().count() == 20_000
