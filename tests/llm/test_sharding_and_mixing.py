import random
from collections import defaultdict

import pytest

from tests.llm.conftest import ODD_TEXTS
from wattlake.llm import mixing, sharding


def slow_capacity(sizes, shards):
    """Smallest largest part over all ways to cut the list, by dynamic programming."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min([best[i]] + [max(best[j], sum(sizes[j:i])) for j in range(i)]) for i in range(len(best))]
    return best[-1]


@pytest.mark.parametrize("seed", range(6))
def test_bounds_reach_the_smallest_capacity(spark, seed):
    draw = random.Random(seed)
    sizes = {draw.getrandbits(63): draw.choice([1, 5, 40, 900 if seed % 2 else 60]) for _ in range(120)}
    groups = spark.createDataFrame(sorted(sizes.items()), "key long, size long")
    bounds = sharding.shard_bounds(groups, 8, radix_bits=2)
    loads = defaultdict(int)
    for key, size in sizes.items():
        loads[sum(key >= b for b in bounds)] += size
    assert max(loads.values()) == slow_capacity([s for _, s in sorted(sizes.items())], 8)


def test_documents_are_sharded_whole(spark, documents):
    texts = ODD_TEXTS + ["copy"] * 60 + [f"text {i}" * (i % 9 + 1) for i in range(400)]
    docs = documents(texts).selectExpr("*", "1 AS size", "2 AS shard", "3 AS bin")
    rows = sharding.shard_documents(docs, 8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    shard_of, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["size"] == len((text or "").encode()) + 1
        shard_of[text].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_no_documents_and_few_documents(spark, documents):
    assert sharding.shard_documents(documents([]), 8).count() == 0
    assert sharding.shard_documents(documents(["a", "b"]), 8).count() == 2
    assert mixing.sample_mixture(documents([])).count() == 0


def slow_targets(sizes, weights, repeats):
    """Give out the total by weight, cap, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {s: 0.0 for s in order}, float(sum(sizes.values())), set(order)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - repeats * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= repeats * sizes[s]:
                target[s] = float(repeats * sizes[s])
                open_.remove(s)
    return target


def test_mix_reaches_its_targets(spark, documents):
    draw = random.Random(1)
    texts = [(" ".join(["w"] * draw.randrange(0, 60)), None, source) for source, n in
             [("big", 3000), ("é", 300), ("small", 20), ("tiny", 3), (None, 500), ("Z", 400)] for _ in range(n)]
    texts += [(t, None, "big") for t in ODD_TEXTS if len(t or "") < 1000]
    docs = documents(texts)
    rows = mixing.sample_mixture(docs).collect()
    assert sorted(rows) == sorted(mixing.sample_mixture(docs.repartition(3)).collect())
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        text = texts[r["doc_id"]][0]
        assert r["size"] == len((text or "").encode().split())
        assert r["taken"] == r["size"] * r["copies"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    expected = slow_targets(sizes, (5, 2, 1), 3)
    for source in sizes:
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= 60
        assert {r["source_size"] for r in rows if r["source"] == source} == {sizes[source]}


def test_sources_without_words_take_no_part(spark, documents):
    texts = [("a b c", None, "full")] * 9 + [(t, None, "void") for t in (None, "", " ")]
    rows = {r["doc_id"]: r for r in mixing.sample_mixture(documents(texts)).collect()}
    assert len(rows) == 12 and sum(r["taken"] for r in rows.values()) == 27
    assert [(rows[i]["source_size"], rows[i]["target"], rows[i]["taken"]) for i in (9, 10, 11)] == [(0, 0, 0)] * 3
    assert mixing.sample_mixture(documents(texts[9:])).count() == 3


def test_longer_documents_are_more_probable_in_the_sample(spark, documents):
    texts = [("w " * (5 if i // 2 % 2 else 50), None, "ab"[i % 2]) for i in range(4000)]
    rows = [r for r in mixing.sample_mixture(documents(texts)).collect() if r["source"] == "b"]
    often = {size: sum(r["copies"] for r in rows if r["size"] == size) for size in (5, 50)}
    assert often[50] > 1.5 * often[5] > 0


def test_the_mix_runs_without_python_on_the_executors(spark, documents, capsys):
    mixing.sample_mixture(documents(["a b", "c"])).explain()
    assert "Python" not in capsys.readouterr().out
