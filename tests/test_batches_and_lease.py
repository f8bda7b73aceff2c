import os
import subprocess
import sys
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.test_streams import deliver, reading
from wattlake.schemas import SILVER_SCHEMA
from wattlake.sources import batches
from wattlake.streaming import replays
from wattlake.streaming.lease import Lease, LeaseLost
from wattlake.streaming.medallion import MedallionPaths, ensure_streams, start_bronze_stream, stop_streams

T0 = datetime(2026, 3, 1, 10, 0)


def fill(spark, paths, part, per_part=4):
    """Deliver the next readings, over two days, and run the streams."""
    bodies = [reading(f"2026-03-0{1 + i % 2}T10:{part:02d}:{i:02d}Z", 100.0 + i) for i in range(per_part)]
    deliver(spark, paths.telemetry_log, bodies, part * per_part, T0 + timedelta(hours=part))
    return ensure_streams(spark, paths, available_now=True, silence=2)


def offsets(frame):
    return sorted(r["topic_offset"] for r in frame.collect())


def test_overlapping_merges_never_count_twice():
    single = [f"batches={i:010d}" for i in range(9)]
    merged = ["batches=0000000000-0000000005", "batches=0000000003-0000000008", "batches=0000000000-0000000002"]
    live = batches.live_batches(["_staged-1", *single, *merged])
    assert live == ["batches=0000000000-0000000005", *single[6:]]
    assert batches.live_batches([]) == []


def test_compaction_keeps_rows_and_lets_streams_resume(spark, scratch):
    paths, seen = MedallionPaths.under(f"{scratch}/input", scratch), f"{scratch}/seen"

    def follow():
        batches.append_batches(batches.stream_batches(spark, paths.silver, SILVER_SCHEMA), seen,
                               f"{scratch}/seen-checkpoint", available_now=True).awaitTermination()

    def silver():
        return batches.read_batches(spark, paths.silver, SILVER_SCHEMA)

    for part in range(3):
        fill(spark, paths, part)
    follow()
    before, files = Counter(map(repr, silver().collect())), len(silver().inputFiles())
    assert batches.compact(spark, paths.silver, SILVER_SCHEMA, ["date"]) == 1
    assert Counter(map(repr, silver().collect())) == before and len(silver().inputFiles()) == 2 < files
    assert batches.compact(spark, paths.silver, SILVER_SCHEMA, ["date"]) == 0
    fill(spark, paths, 3)
    follow()
    assert offsets(silver()) == offsets(batches.read_batches(spark, seen, SILVER_SCHEMA)) == list(range(16))
    batches.compact(spark, paths.silver, SILVER_SCHEMA, ["date"], merged_bytes=1)  # all too large to merge
    batches.compact(spark, paths.silver, SILVER_SCHEMA, ["date"])
    assert offsets(silver()) == list(range(16)) and len(silver().inputFiles()) == 2


def test_a_stopped_write_leaves_no_trace(spark, scratch):
    rows = spark.range(5)

    def stopped():
        raise LeaseLost("gone")

    with pytest.raises(LeaseLost):
        batches.write_batch(rows, f"{scratch}/t", "0000000000", guard=stopped)
    assert batches.folder_names(spark, f"{scratch}/t") == []
    assert batches.write_batch(rows, f"{scratch}/t", "0000000000")
    assert not batches.write_batch(spark.range(9), f"{scratch}/t", "0000000000")
    assert batches.read_batches(spark, f"{scratch}/t", rows.schema).count() == 5


def test_one_owner_at_a_time(spark, scratch):
    first = Lease.take(spark, f"{scratch}/owner", silence=2)
    assert first and Lease.take(spark, f"{scratch}/owner", silence=2) is None
    first.check()
    first.stop_beating()
    second = Lease.take(spark, f"{scratch}/owner", silence=2)
    assert second and second.term == 2
    with pytest.raises(LeaseLost):
        first.check()
    second.release()
    assert Lease.take(spark, f"{scratch}/owner", silence=600).term == 3


def test_a_replaced_owner_adds_nothing(spark, scratch):
    paths = MedallionPaths.under(f"{scratch}/input", scratch)
    old = Lease.take(spark, f"{paths.checkpoints}/owner", silence=2)
    assert fill(spark, paths, 0) == []  # refused
    assert batches.folder_names(spark, paths.bronze) == []
    old.stop_beating()
    assert len(fill(spark, paths, 1)) == 2
    deliver(spark, paths.telemetry_log, [reading("2026-03-01T12:00:00Z", 1.0)], 8, T0)
    late = start_bronze_stream(spark, paths, available_now=True, guard=old.check, query_name="woken")
    with pytest.raises(Exception, match="LeaseLost"):
        late.awaitTermination()
    assert spark.read.parquet(paths.bronze).count() == 8
    ensure_streams(spark, paths, available_now=True, silence=2)
    assert offsets(batches.read_batches(spark, paths.silver, SILVER_SCHEMA)) == list(range(9))


def test_seen_offsets_stay_few_ranges(spark, scratch):
    def log(*spans):
        return spark.createDataFrame([(p, o) for p, first, last in spans for o in range(first, last)],
                                     "topic_partition int, topic_offset long")

    def ranges(frame):
        return sorted(map(tuple, frame.collect()))

    seen = replays.merged_ranges(replays.offset_ranges(log((0, 0, 70_000), (0, 5, 9), (0, 70_001, 70_005), (1, 3, 4))))
    assert ranges(seen) == [(0, 0, 69_999), (0, 70_001, 70_004), (1, 3, 3)]
    new = replays.new_messages(log((0, 69_998, 70_007), (0, 69_998, 70_007), (1, 0, 5), (2, 3, 4)), seen)
    assert ranges(new) == [(0, 70_000), (0, 70_005), (0, 70_006), (1, 0), (1, 1), (1, 2), (1, 4), (2, 3)]
    assert ranges(replays.merged_ranges(seen.union(replays.offset_ranges(new)))) == [(0, 0, 70_006), (1, 0, 4), (2, 3, 3)]

    paths = MedallionPaths.under(f"{scratch}/input", scratch)
    for part in range(5):
        fill(spark, paths, part)
        fill(spark, paths, max(0, part - 2))  # replayed copies
    assert ranges(replays.ranges_before(spark, f"{paths.checkpoints}/bronze-offsets", 99)) == [(0, 0, 19)]
    assert offsets(spark.read.parquet(paths.bronze)) == list(range(20))


OWNER = """
import sys, time
from wattlake.session import build_session
from wattlake.streaming.medallion import MedallionPaths, ensure_streams
spark = build_session("local[2]", shuffle_partitions=2)
ensure_streams(spark, MedallionPaths.under(sys.argv[1] + "/input", sys.argv[1]), silence=3)
print("running", flush=True)
time.sleep(600)
"""


def test_another_process_takes_over_when_the_owner_is_killed(spark, scratch):
    paths = MedallionPaths.under(f"{scratch}/input", scratch)
    deliver(spark, paths.telemetry_log, [reading("2026-03-01T10:00:00Z", 1.0)], 0, T0)
    path = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH", "")])
    owner = subprocess.Popen([sys.executable, "-c", OWNER, scratch], stdout=subprocess.PIPE,
                             stderr=subprocess.DEVNULL, env=os.environ | {"PYTHONPATH": path})
    try:
        assert owner.stdout.readline() == b"running\n"
        assert ensure_streams(spark, paths, available_now=True, silence=3) == []
    finally:
        owner.kill()
        owner.wait()
    deliver(spark, paths.telemetry_log, [reading("2026-03-01T10:01:00Z", 1.0)], 1, T0)
    try:
        assert len(ensure_streams(spark, paths, available_now=True, silence=3)) == 2
        assert offsets(batches.read_batches(spark, paths.silver, SILVER_SCHEMA)) == [0, 1]
    finally:
        stop_streams(spark, paths)
