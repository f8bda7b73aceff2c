"""Rank documents by the terms they share with given items, such as test questions.

Every document is reduced to the terms that some item has, the most frequent
term first.  Sorted that way, documents with the same leading terms lie together
and form the subtrees of a prefix tree.  Each subtree knows how often each of
its terms occurs in one document at most, and its shortest document.  This bounds
the score that an item can reach in there, so a depth-first search passes over
subtrees that can't improve on the best documents found so far.

A document's score for an item is the sum, over the item's terms, of
``w * (1000000000 * tf div (1000 * tf + 20 * m))``.  The term's weight w is
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` with N documents that have any
term, df of which have this one; m is ``50 + 50 * n * N div L`` for a document
of n terms where all documents have L; tf is the term's count in the document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.tables import stored, text_slices

# Terms are runs of ASCII letters and digits and of all other characters beyond
# ASCII; only A-Z are lower-cased.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).replace(
    bytes(range(65, 91)), bytes(range(97, 123)))
# Items searched for in one pass over the documents.
BLOCK_ITEMS = 256
# Documents in one tree, and in a subtree that is no longer divided.
TREE_DOCS = 1 << 15
LEAF_DOCS = 256


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLDED).split()


def _count_terms(numbers: dict[bytes, int]):
    """For every document the number of its terms, and those in ``numbers`` with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                length, bounds, terms, counts = [], [0], [], []
                for text in part.column("text").to_pylist():
                    words = terms_of(text)
                    found = Counter(filter(None, map(numbers.get, words)))
                    length.append(len(words))
                    terms += found.keys()
                    counts += found.values()
                    bounds.append(len(terms))
                bounds = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(length, pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(terms, pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))],
                    ["doc_id", "length", "terms", "counts"])
    return run


def saturated(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The part of a score that grows with tf and falls with m."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


class DocumentTree:
    """A prefix tree over documents' term vectors, each in order of ``rank``."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 rank: np.ndarray, leaf_docs: int = LEAF_DOCS) -> None:
        starts = np.cumsum(sizes) - sizes
        order = np.lexsort((rank[terms], np.repeat(np.arange(len(ids)), sizes)))
        path = rank[terms[order]].astype(">u4").tobytes()
        keys = [path[4 * s:4 * (s + n)] for s, n in zip(starts.tolist(), sizes.tolist())]
        docs = np.array(sorted(range(len(ids)), key=keys.__getitem__), np.int64)
        self._keys = [keys[i] for i in docs]
        self.ids, self.m = ids[docs], m[docs]
        self.starts = np.append(0, np.cumsum(sizes[docs]))
        entries = order[np.repeat(starts[docs] - self.starts[:-1], sizes[docs]) + np.arange(len(terms))]
        self.terms, self.counts = terms[entries], counts[entries].astype(np.int64)

        # Documents from and to which each subtree reaches, and the subtrees below it.
        self.nodes: list[tuple[int, int]] = [(0, len(ids))]
        self.children: list[list[int]] = [[]]
        self._divide(leaf_docs)
        leaves = sorted((i for i, below in enumerate(self.children) if not below), key=self.nodes.__getitem__)
        self.most = np.zeros((len(self.nodes), len(rank)), np.int32)
        at_leaf = np.repeat(leaves, [self.starts[self.nodes[i][1]] - self.starts[self.nodes[i][0]] for i in leaves])
        np.maximum.at(self.most, (at_leaf, self.terms), self.counts.astype(np.int32))
        for node in reversed(range(len(self.nodes))):  # children come after their parents
            if self.children[node]:
                self.most[node] = self.most[self.children[node]].max(axis=0)
        self.least_m = np.array([self.m[low:high].min() for low, high in self.nodes])

    def _divide(self, leaf_docs: int) -> None:
        """Divide subtrees where their documents' terms begin to differ."""
        todo = [0]
        while todo:
            node = todo.pop()
            low, high = self.nodes[node]
            first, last = self._keys[low], self._keys[high - 1]
            if high - low <= leaf_docs or first == last:
                continue
            shared = next((i for i in range(0, len(first), 4) if first[i:i + 4] != last[i:i + 4]), len(first))
            branch = np.array([int.from_bytes(k[shared:shared + 4], "big") for k in self._keys[low:high]])
            cuts = [low, *(np.flatnonzero(np.diff(branch)) + low + 1).tolist(), high]
            # Neighbouring branches with few documents are kept together.
            parts = [low]
            for cut, after in zip(cuts[1:], [*cuts[2:], math.inf]):
                if after - parts[-1] > leaf_docs:
                    parts.append(cut)
            for part in zip(parts, parts[1:]):
                self.children[node].append(len(self.nodes))
                todo.append(len(self.nodes))
                self.nodes.append(part)
                self.children.append([])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``best`` highest-scoring documents above 0."""
        bounds = saturated(self.most[:, terms].astype(np.int64), self.least_m[:, None]) @ weights[terms]
        wanted = np.zeros(len(weights), np.int64)
        wanted[terms] = weights[terms]
        ids, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        todo = [0]
        while todo:
            node = todo.pop()
            if bounds[node] < least:
                continue
            if self.children[node]:
                todo += sorted(self.children[node], key=bounds.__getitem__)  # the most promising is next
                continue
            low, high = self.nodes[node]
            first, last = self.starts[low], self.starts[high]
            hits = np.flatnonzero(wanted[self.terms[first:last]]) + first
            owner = np.searchsorted(self.starts, hits, side="right") - 1
            parts = wanted[self.terms[hits]] * saturated(self.counts[hits], self.m[owner])
            sums = np.zeros(high - low, np.int64)
            np.add.at(sums, owner - low, parts)
            good = np.flatnonzero(sums >= least)
            ids, scores = np.append(ids, self.ids[low + good]), np.append(scores, sums[good])
            if len(ids) > best:
                top = np.lexsort((ids, -scores))[:best]
                ids, scores = ids[top], scores[top]
            if len(ids) == best:
                least = max(1, scores.min())
        return ids, scores


def _search_trees(items: list[tuple[int | None, np.ndarray]], weights: np.ndarray, rank: np.ndarray,
                  documents: int, words: int, best: int):
    def found(docs: pa.Table) -> pa.RecordBatch:
        terms, counts = (docs.column(c).combine_chunks() for c in ("terms", "counts"))
        m = 50 + 50 * docs.column("length").to_numpy() * documents // words
        ids = docs.column("doc_id").fill_null(-(1 << 63)).to_numpy()
        tree = DocumentTree(ids, m, terms.value_lengths().to_numpy(), terms.flatten().to_numpy(),
                            counts.flatten().to_numpy(), rank)
        results = [tree.search(mine, weights, best) for _, mine in items]
        lengths = [len(r[0]) for r in results]
        ids = np.concatenate([r[0] for r in results])
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in items], pa.int64()).take(pa.array(np.repeat(np.arange(len(items)), lengths))),
             pa.array(ids, mask=ids == -(1 << 63)), pa.array(np.concatenate([r[1] for r in results]))],
            ["item_id", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= TREE_DOCS:
                yield found(pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            yield found(pa.Table.from_batches(held))
    return run


def _block_matches(docs: DataFrame, items: dict[int | None, set[bytes]], best: int) -> DataFrame:
    """The best documents of every tree for each item of a block."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())), 1)}
    vectors = stored(docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS binary) AS text").mapInArrow(
        _count_terms(numbers), "doc_id long, length long, terms array<int>, counts array<int>"), "term-vectors")
    documents, words = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    # One row per term of the items, however many documents there are.
    having = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    df = np.array([having.get(i, 0) for i in range(len(numbers) + 1)])
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()])
    rank = np.argsort(np.argsort(-df, kind="stable"))
    queries = [(item, np.array(sorted(numbers[t] for t in terms), np.int64)) for item, terms in items.items()]
    return vectors.where("size(terms) > 0").mapInArrow(
        _search_trees(queries, weights, rank, documents, words, best), "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` documents for every item, by score and then ascending doc_id.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Returns
    item_id, rank (from 1), doc_id and score; documents without any of an
    item's terms are left out, and so are items that match nothing.  Rows that share an
    item_id are one item with the terms of all; a row of ``docs`` is ranked by
    itself, also if its doc_id occurs again.  Null texts have no terms.
    """
    spark = docs.sparkSession
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        texts: dict[int | None, set[bytes]] = {}
        mine = items.where(F.pmod(F.xxhash64(F.col("item_id").cast("long")), F.lit(blocks)) == block)
        for row in mine.selectExpr("CAST(item_id AS long)", "CAST(text AS binary)").collect():
            texts.setdefault(row[0], set()).update(terms_of(row[1]))
        if texts:
            found = found.union(_block_matches(docs, texts, best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))
