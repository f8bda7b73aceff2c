import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS
from wattlake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def slow_ranking(docs, items, best):
    """Score every document for every item."""
    counts = {i: Counter(terms(text)) for i, text in docs}
    df = Counter(t for c in counts.values() for t in c)
    n, words = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    result = []
    for item, text in items:
        scores = []
        for doc, has in counts.items():
            m = 50 + 50 * has.total() * n // words if words else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * has[t] // (1000 * has[t] + 20 * m)) for t in set(terms(text)) if has[t])
            if score > 0:
                scores.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(result)


def test_ranking_equals_that_of_all_scores(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 7)
    draw = random.Random(3)
    vocabulary = [f"T{i}é" if i % 7 else f"T{i}" for i in range(80)]
    weights = [1 / (i + 1) for i in range(80)]
    texts = [" ".join(draw.choices(vocabulary, weights, k=draw.randrange(1, 60))) for _ in range(500)]
    texts += ODD_TEXTS + texts[:40] + ["T3é, t4é; T5é"] * 60
    items = [(i, " ".join(draw.choices(vocabulary, k=9)).lower()) for i in range(20)]
    items += [(20, None), (21, "nowhere"), (22, "a Naïve word"), (23, "t3é-T4é")]
    found = lexical_search.rank_documents(
        documents(texts).selectExpr("*", "1 AS score", "2 AS length", "3 AS item_id").repartition(2),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "4 AS doc_id"), best=12)
    assert sorted(map(tuple, found.collect())) == slow_ranking(list(enumerate(texts)), items, 12)


@pytest.mark.parametrize("leaf_docs", [1, 5, 64])
def test_trees_find_what_a_full_scan_finds(leaf_docs):
    draw = np.random.default_rng(leaf_docs)
    vectors = [np.unique(draw.zipf(1.3, draw.integers(1, 30)) % 50) for _ in range(700)]
    vectors += vectors[:80] * 2
    ids, m, sizes = draw.permutation(len(vectors)), draw.integers(50, 400, len(vectors)), np.array(list(map(len, vectors)))
    terms, counts = np.concatenate(vectors), draw.integers(1, 9, sizes.sum())
    tree = lexical_search.DocumentTree(ids, m, sizes, terms, counts, draw.permutation(50), leaf_docs)
    weights, owner = draw.integers(1, 9000, 50), np.repeat(np.arange(len(vectors)), sizes)
    for _ in range(40):
        item = draw.choice(50, 6, replace=False)
        mine = np.isin(terms, item)
        scores = np.zeros(len(vectors), np.int64)
        np.add.at(scores, owner[mine], weights[terms[mine]] * lexical_search.saturated(counts[mine], m[owner[mine]]))
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if s)[:20]
        found = tree.search(item, weights, 20)
        assert sorted((-s, i) for i, s in zip(*map(np.ndarray.tolist, found))) == best


def test_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "x y"), (1, "x y"), (None, "x"), (2, "z z z")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "x"), (5, "y"), (None, "x")], "item_id long, text string")
    rows = [tuple(r) for r in lexical_search.rank_documents(docs, items).collect()]
    assert [r[:3] for r in rows if r[0] == 5] == [(5, 1, 1), (5, 2, 1), (5, 3, None)]
    assert {r[2] for r in rows if r[0] is None} == {1, None}


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert lexical_search.rank_documents(documents([]), items).count() == 0
    assert lexical_search.rank_documents(documents([None, ""]), items).count() == 0
    assert lexical_search.rank_documents(documents(["x"]), items.limit(0)).count() == 0
