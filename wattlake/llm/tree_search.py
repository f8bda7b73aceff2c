"""Exact top-k inner products with KD-trees.

Every shard of vectors becomes a KD-tree by median splits; each node keeps the
tight bounding box of its vectors.  A query walks the tree best first: the
largest inner product that a node's box allows decides the order, and nodes
that cannot beat the k-th score found so far are never opened.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.vectors import best, clean_vectors, search_blocks

LEAF_ROWS = 256


class Tree:
    """Nodes in one array each; children of node i stand at ``children[i]``."""

    def __init__(self, data: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.rows: list[np.ndarray | None] = []
        self.children: list[tuple[int, int] | None] = []
        lows, highs = [], []
        todo = [(np.arange(len(data)), -1, 0)]
        while todo:
            rows, parent, side = todo.pop()
            mine = data[rows]
            low, high = mine.min(axis=0), mine.max(axis=0)
            node = len(lows)
            lows.append(low)
            highs.append(high)
            if parent >= 0:
                self.children[parent][side] = node
            widest = int(np.argmax(high - low))
            if len(rows) <= leaf_rows or low[widest] == high[widest]:
                self.rows.append(rows)
                self.children.append(None)
                continue
            self.rows.append(None)
            self.children.append([-1, -1])
            half = len(rows) // 2
            order = np.argpartition(mine[:, widest], half)
            todo += [(rows[order[:half]], node, 0), (rows[order[half:]], node, 1)]
        self.lows, self.highs = np.stack(lows), np.stack(highs)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product each node's box allows, for every query."""
        return np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T


def tree_searcher(k: int, leaf_rows: int = LEAF_ROWS):
    """A search of one shard of whole-number vectors for the highest inner products."""

    def search(ids, data, query_ids, queries):
        # Sums of products below 2**53 are exact in double precision.
        peak = float(np.abs(data).max()) * float(np.abs(queries).max()) * data.shape[1]
        if peak >= 2 ** 53:
            data, queries = data.astype(np.int64).astype(object), queries.astype(np.int64).astype(object)
        tree = Tree(data, leaf_rows)
        leaves = {i: (ids[r], data[r]) for i, r in enumerate(tree.rows) if r is not None}
        found = []
        for query_id, query, bound in zip(query_ids, queries, tree.bounds(queries)):
            top_ids, top_scores = ids[:0], data[:0, 0]
            heap = [(-bound[0], 0)]
            while heap:
                limit, node = heapq.heappop(heap)
                if len(top_ids) == k and -limit < top_scores[-1]:
                    break
                if tree.children[node] is None:
                    leaf_ids, leaf = leaves[node]
                    scores = leaf @ query
                    keep = leaf_ids != query_id
                    if len(top_ids) == k:
                        keep &= scores >= top_scores[-1]
                    top_ids, top_scores = best(np.concatenate([top_ids, leaf_ids[keep]]),
                                               np.concatenate([top_scores, scores[keep]]), k)
                else:
                    for child in tree.children[node]:
                        if len(top_ids) < k or bound[child] >= top_scores[-1]:
                            heapq.heappush(heap, (-bound[child], child))
            found.append((top_ids, top_scores.astype(np.int64)))
        return found

    return search


def whole_number_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """Vectors with each component x as floor(scale * x)."""
    return clean_vectors(table).select("vec_id", F.transform(
        "vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double")).alias("vector"))


def highest_products(table: DataFrame, is_query, k: int = 20, scale: int = 64) -> DataFrame:
    """The exact ``k`` highest integer inner products of every query vector.

    ``table`` has vec_id and embedding, whose components count as
    floor(scale * x).  Returns query_id, rank, vec_id and score (long); equal
    scores go to the smaller vec_id.  Null vectors and those with null, NaN or
    infinite components take no part; zero vectors do.
    """
    vectors = whole_number_vectors(table, scale)
    return search_blocks(vectors, vectors.where(is_query), tree_searcher(k), k, "long")
