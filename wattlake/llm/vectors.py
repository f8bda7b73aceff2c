"""What both vector searches share: clean vectors, blocks and merged results.

A search compares a stated set of query vectors with all vectors.  Vectors are
dealt into shards and queries into blocks; every block meets every shard once,
in a task of bounded size, and each task returns its own best matches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD_ROWS = 8_192
BLOCK_ROWS = 512

Searcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def clean_vectors(table: DataFrame) -> DataFrame:
    """vec_id and vector (array<double>) of rows without null, NaN or infinite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                        & (F.size("embedding") > 0))
            .where(~bad)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.col("embedding").cast("array<double>").alias("vector")))


def search_blocks(vectors: DataFrame, queries: DataFrame, search: Searcher, k: int, score_type: str,
                  shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Best ``k`` matches of each query among all vectors but its own.

    ``search`` gets the ids and vectors of a shard and of a block of queries and
    returns, for each query, the ids and scores of its best matches.  Returns
    query_id, rank (from 1), vec_id and score; equal scores go to the smaller
    vec_id.  A table without vectors or queries gives no rows.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    # Both sides need keys of one type, or equal keys would go to different tasks.
    left = (vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    right = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def run(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if data.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids, query_ids = data["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        found = search(ids, np.stack(data["vector"]), query_ids, np.stack(asked["vector"]))
        return pd.DataFrame({
            "query_id": np.repeat(query_ids, [len(i) for i, _ in found]),
            "vec_id": np.concatenate([i for i, _ in found]),
            "score": np.concatenate([s for _, s in found])})

    found = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
             .applyInPandas(run, f"query_id long, vec_id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
