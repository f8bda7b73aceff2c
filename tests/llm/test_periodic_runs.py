import random

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS
from wattlake.llm import periodic_runs


def slow_runs(words, repeats=4, least=6):
    """Try every period at every place."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def slow_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def sample_text(draw):
    """Few different words, some stretches repeated, some of them nested."""
    words = []
    for _ in range(draw.randrange(1, 6)):
        piece = [draw.choice("abc") for _ in range(draw.randrange(1, 14))]
        if draw.random() < 0.3:
            piece = piece[:2] * draw.randrange(3, 6) + piece[2:]
        times = draw.choice([1, 1, 2, 4, 5, 9])
        words += piece * times + piece[:draw.randrange(len(piece))]
    return " ".join(words)


def test_runs_equal_those_of_a_slow_search(spark, documents):
    draw = random.Random(5)
    texts = [sample_text(draw) for _ in range(600)] + [t for t in ODD_TEXTS if len(t or "") < 5000]
    docs = documents(texts).selectExpr("*", "1 AS runs", "2 AS collapsed")
    rows = periodic_runs.collapse_runs(docs.repartition(3)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        words = [w.decode() for w in (texts[r["doc_id"]] or "").encode().split()]
        assert [tuple(x) for x in r["runs"]] == slow_runs(words), words
        assert r["collapsed"] == slow_collapse(words, slow_runs(words))
    assert sum(len(r["runs"]) for r in rows) > 300


def test_very_long_runs(spark, documents):
    texts = ["again " * 200_000, " ".join(str(i % 30_011) for i in range(130_000)), None]
    rows = {r["doc_id"]: r for r in periodic_runs.collapse_runs(documents(texts)).collect()}
    assert [tuple(x) for x in rows[0]["runs"]] == [(0, 200_000, 1)] and rows[0]["collapsed"] == "again"
    assert [tuple(x) for x in rows[1]["runs"]] == [(0, 130_000, 30_011)]
    assert rows[2]["runs"] == [] and rows[2]["collapsed"] == ""


def test_no_documents_and_too_few_repeats(spark, documents):
    assert periodic_runs.collapse_runs(documents([])).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find_runs(np.arange(3), np.array([2]), min_repeats=3)
