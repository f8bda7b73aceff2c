"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.tables import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Relink each node's larger (or its smaller) neighbours to the smallest one.

    Minima are combined before the shuffle, and the join back is an ordinary
    equi-join that adaptive execution can split, so a hub needs no task that
    holds all its neighbours.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = (both.groupBy("a").agg(F.min("b").alias("least"))
             .select(F.col("a").alias("node"), F.least("a", "least").alias("least")))
    joined = both.join(least, both["a"] == least["node"])
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select("b", "least").union(least.select("node", "least")).toDF("a", "b")
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``links`` has the long columns a and b.  Returns node and component for
    every node that is not itself the smallest of its component.  Alternating
    large-star and small-star steps turn every component into a star around its
    smallest node; each step's links are stored, so a lost executor repeats
    one step at most.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "components-links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        links = stored(_star(_star(links, larger=True), larger=False), "components-links")
