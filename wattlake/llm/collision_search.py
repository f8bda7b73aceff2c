"""Approximate nearest neighbours by counting collisions.

Each hash function projects all vectors onto one random direction and keeps
the projections sorted.  Around a query's own projection a window opens and
widens step by step (virtual rehashing); a vector inside a window collides
with the query.  Vectors that collide in enough projections are verified with
the exact inner product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.vectors import best, clean_vectors, search_blocks

PROJECTIONS = 32
COLLISION_SHARE = 0.7
FIRST_WIDTH = 0.6
WIDENING = 1.2
STEPS = 12
VERIFIED_SHARE = 0.4
SEED = 7


def collision_searcher(k: int, norm: float, projections: int = PROJECTIONS,
                       collision_share: float = COLLISION_SHARE, verified_share: float = VERIFIED_SHARE):
    """A search of one shard for the largest inner products.

    One more component brings every vector to the length ``norm``; with 0 there
    for queries, the largest inner product is the smallest distance.
    """
    threshold = int(np.ceil(collision_share * projections))

    def search(ids, data, query_ids, queries):
        rng = np.random.default_rng(SEED)
        directions = rng.standard_normal((data.shape[1] + 1, projections))
        filler = np.sqrt(np.maximum(norm ** 2 - (data ** 2).sum(axis=1), 0))
        values = data @ directions[:-1] + filler[:, None] * directions[-1]
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        centres = queries * (norm / np.maximum(lengths, 1e-300)) @ directions[:-1]
        order = np.argsort(values, axis=0, kind="stable").T
        lines = np.take_along_axis(values.T, order, axis=1)
        wanted = min(len(ids), max(50 * k, int(verified_share * len(ids))))
        # Where each window begins and ends in each sorted array, step by step;
        # the last window covers everything.
        widths = [norm * FIRST_WIDTH * WIDENING ** step for step in range(STEPS)]
        edges = np.stack([[np.searchsorted(line, c - w), np.searchsorted(line, c + w, side="right")]
                          for w in widths for line, c in zip(lines, centres.T)])
        edges = edges.reshape(STEPS, projections, 2, len(queries))
        edges = np.concatenate([edges, np.broadcast_to([[[0], [len(ids)]]], (1, *edges.shape[1:]))])
        found = []
        for i, (query_id, query) in enumerate(zip(query_ids, queries)):
            counts = np.zeros(len(ids), np.int64)
            low = high = edges[0, :, 0, i].tolist()
            for step in edges[:, :, :, i]:
                # Count only what the wider windows newly cover.
                begin, end = step[:, 0].tolist(), step[:, 1].tolist()
                counts += np.bincount(np.concatenate(
                    [line[a:b] for line, a, b in zip(order, begin, low)]
                    + [line[a:b] for line, a, b in zip(order, high, end)]), minlength=len(ids))
                low, high = begin, end
                near = np.flatnonzero(counts >= threshold)
                if len(near) >= wanted:
                    break
            near = near[ids[near] != query_id]
            found.append(best(ids[near], data[near] @ query, k))
        return found

    return search


def nearest_by_collisions(table: DataFrame, is_query, k: int = 20, **search) -> DataFrame:
    """The ``k`` largest inner products found for every query vector.

    ``table`` has vec_id and embedding; ``is_query`` is a condition on its
    columns.  Returns query_id, rank, vec_id and score (double).  Null and zero
    vectors and those with null, NaN or infinite components take no part; with
    fewer than ``k`` other vectors, all are returned.
    """
    vectors = clean_vectors(table).where(F.exists("vector", lambda x: x != 0))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    norm = vectors.agg(F.sqrt(F.max(squares))).first()[0] or 1.0
    return search_blocks(vectors, vectors.where(is_query), collision_searcher(k, norm, **search), k, "double")
