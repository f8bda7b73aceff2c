import math
import random

import numpy as np
import pytest

from wattlake.llm import tree_search, vectors
from wattlake.llm.collision_search import nearest_by_collisions


def slow_top(rows, is_query, k):
    """Compare every query with every other vector."""
    result = {}
    for query_id, query in rows.items():
        if is_query(query_id):
            scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in rows.items() if i != query_id]
            result[query_id] = [(i, -s) for s, i in sorted(scores)[:k]]
    return result


def found(rows):
    result = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        assert r["rank"] == len(result.setdefault(r["query_id"], [])) + 1
        result[r["query_id"]].append((r["vec_id"], r["score"]))
    return result


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>, label int")


# Made up for the tests: vectors that cannot be compared.
BROKEN = [(9000, None, 1), (9020, [], 1), (9040, [1.0, None], 1), (9060, [math.nan, 1.0], 1),
          (9080, [math.inf, 1.0], 1)]


def clustered(count, size, seed):
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((8, size))
    data = centres[draw.integers(0, 8, count)] * 0.6 + draw.standard_normal((count, size))
    return (data / np.linalg.norm(data, axis=1, keepdims=True)).astype(np.float32)


def test_tree_search_equals_brute_force(spark):
    data = clustered(1500, 6, 1)
    data[100:160] = data[7]
    data[200] = 0
    docs = table(spark, [(i, v.tolist(), 0) for i, v in enumerate(data)] + BROKEN)
    whole = {i: [math.floor(64 * float(x)) for x in v] for i, v in enumerate(data)}
    expected = slow_top(whole, lambda i: i % 20 == 0, 20)
    assert found(tree_search.highest_products(docs, "vec_id % 20 = 0").collect()) == expected
    clean = tree_search.whole_number_vectors(docs)
    split = vectors.search_blocks(clean, clean.where("vec_id % 20 = 0"), tree_search.tree_searcher(20, leaf_rows=16),
                                  20, "long", shard_rows=200, block_rows=20)
    assert found(split.collect()) == expected
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(split.select("*").collect()) == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tree_search_is_exact_for_large_numbers(spark):
    rows = {i: [2.0 ** 28 + i, float(i)] for i in range(30)}
    docs = spark.createDataFrame([(i, v, 0) for i, v in rows.items()], "vec_id long, embedding array<double>, label int")
    expected = slow_top({i: [int(x) for x in v] for i, v in rows.items()}, lambda i: i == 0, 5)
    assert found(tree_search.highest_products(docs, "vec_id = 0", 5, scale=1).collect()) == expected


@pytest.mark.parametrize("count", [300, 6000])
def test_collision_search_finds_nine_in_ten(spark, count):
    data = clustered(count, 48, 2)
    docs = table(spark, [(i, v.tolist(), 0) for i, v in enumerate(data)])
    mine = found(nearest_by_collisions(docs, "vec_id % 60 = 0").collect())
    products = data.astype(float) @ data.astype(float).T
    np.fill_diagonal(products, -np.inf)
    hits = 0
    for query_id, near in mine.items():
        assert len(near) == 20
        best = set(np.argsort(-products[query_id])[:20].tolist())
        hits += len(best & {i for i, _ in near})
        assert all(score == pytest.approx(products[query_id, i], abs=1e-12) for i, score in near)
    assert len(mine) == -(-count // 60) and hits >= 0.93 * 20 * len(mine)


def test_few_odd_and_no_vectors(spark):
    few = [(0, [1.0, 0.0], 0), (20, [2.0, 1.0], 0), (21, [2.0, 1.0], 0), (22, [0.0, 0.0], 0)]
    docs = table(spark, few + BROKEN).selectExpr("*", "1 AS score", "2 AS shard", "3 AS vector")
    near = found(nearest_by_collisions(docs, "vec_id % 20 = 0").collect())
    assert near == {0: [(20, 2.0), (21, 2.0)], 20: [(21, 5.0), (0, 2.0)]}
    assert len(found(tree_search.highest_products(docs, "vec_id % 20 = 0").collect())[20]) == 3
    for search in (nearest_by_collisions, tree_search.highest_products):
        assert search(table(spark, []), "vec_id % 20 = 0").count() == 0
        assert search(table(spark, few), "vec_id = 5").count() == 0
