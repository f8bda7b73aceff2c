import random
from decimal import Decimal

from pyspark.sql import functions as F

from wattlake.functions import exact_mean, exact_sum, stable_key
from wattlake.functions.decode import decode_json_object
from wattlake.functions.times import parse_event_time

AWKWARD = [None, "", "|", "~", "1:a", "a", "a|", "|a", "2:ab", ":", "~|~", "ab"]


def test_stable_key_separates_every_distinct_tuple(spark):
    rng = random.Random(7)
    rows = {tuple(rng.choice(AWKWARD) for _ in range(3)) for _ in range(600)}
    df = spark.createDataFrame(sorted(rows, key=repr), "a string, b string, c string")
    keys = df.select(stable_key(F.col("a"), F.col("b"), F.col("c")).alias("k"))
    assert keys.distinct().count() == len(rows)
    assert keys.where(F.col("k").isNull()).count() == 0


def test_exact_sum_and_mean_ignore_row_order(spark):
    rng = random.Random(11)
    values = [round(rng.uniform(-2, 2), 2) for _ in range(5000)] + [None] * 7
    total = sum(Decimal(str(v)) for v in values if v is not None)
    count = sum(1 for v in values if v is not None)
    for seed in (1, 2):
        shuffled = values[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame([(v,) for v in shuffled], "x double").repartition(7)
        row = df.agg(exact_sum(F.col("x")).alias("s"), exact_mean(F.col("x")).alias("m")).first()
        assert row.s == float(total)
        assert abs(row.m - float(total / count)) <= 1e-15


def test_only_whole_json_objects_are_decoded(spark):
    # Made-up bodies, most of them broken on purpose.
    good = ['{"a":"x","n":1.5}', ' {"n":NaN,"a":null} ', '{"a":"x","n":"hot"}']
    bad = ['{"a":"x"} junk', '{"a":"x"}{"a":"y"}', '{"a":"x"},{"a":"y"}', "{'a':'x'}", '[{"a":"x"}]', '{"a":', "", "null"]
    rows = spark.createDataFrame([(i, bytearray(b.encode())) for i, b in enumerate(good + bad)], "i int, value binary")
    got = rows.select("i", decode_json_object(rows["value"], "a string, n double").alias("d")).select("i", "d.a", "d.n")
    found = {r["i"]: (r["a"], str(r["n"])) for r in got.collect()}
    assert [found[i] for i in range(3)] == [("x", "1.5"), (None, "nan"), ("x", "None")]
    assert all(found[i] == (None, "None") for i in range(3, len(found)))


def test_event_time_must_end_with_its_text(spark):
    rows = spark.createDataFrame([("2026-03-01T00:00:00Z\n",), ("2026-03-01T00:00:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time(rows["t"])).collect()] == [True, False]


def test_numbers_in_text_fields_keep_their_text(spark):
    sent = ["1.50", "1e3", "-0.10", "12345678901234567890123", "7"]
    bodies = [f'{{"n": 2.50, "a": {x}}}' for x in sent] + ['{"a": "1.50"}', '{"x": {"a": 8.10}, "a": 7.0}']
    rows = spark.createDataFrame([(i, bytearray(b.encode())) for i, b in enumerate(bodies)], "i int, value binary")
    found = rows.select("i", decode_json_object(F.col("value"), "a STRING, n DOUBLE")["a"]).collect()
    assert [r[1] for r in sorted(found)] == [*sent, "1.50", "7.0"]
