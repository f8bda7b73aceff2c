"""The site -> building -> asset hierarchy as vertex and edge tables.

Vertices and CONTAINS edges come from the placement register.  Ancestors are
the transitive closure of the edges, computed by semi-naive iteration: each
round joins only the pairs found in the previous round with the edges, and
keeps the pairs not seen before, so the loop stops at any depth and on cycles.
Each round's result is checkpointed to cut the lineage of the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from wattlake.session import shared_folder

LEVELS = [("site_id", "Site"), ("building_id", "Building"), ("asset_id", "Asset")]


def hierarchy_vertices(placements: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """One vertex per distinct site, building and asset of the placements.

    ``name`` is the label, a space and the id; ``type`` is the asset type from
    dim_asset for assets with metadata, else null.
    """
    parts = [
        placements.where(F.col(col).isNotNull()).select(
            F.col(col).alias("id"), F.lit(label).alias("label")).distinct()
        for col, label in LEVELS
    ]
    vertices = parts[0].unionByName(parts[1]).unionByName(parts[2])
    types = dim_asset.select(F.col("asset_id").alias("id"), F.lit("Asset").alias("label"),
                             F.col("asset_type").alias("type"))
    return (vertices.join(types, ["id", "label"], "left")
            .select("id", "label", F.concat_ws(" ", "label", "id").alias("name"),
                    F.col("type").cast(StringType())))


def labelled_edges(placements: DataFrame) -> DataFrame:
    """Edges with the labels of both ends: src_label, src, dst_label, dst."""
    parts = []
    for (parent, parent_label), (child, child_label) in zip(LEVELS, LEVELS[1:]):
        parts.append(
            placements.where(F.col(parent).isNotNull() & F.col(child).isNotNull())
            .select(F.lit(parent_label).alias("src_label"), F.col(parent).alias("src"),
                    F.lit(child_label).alias("dst_label"), F.col(child).alias("dst"))
            .distinct())
    return parts[0].unionByName(parts[1])


def rebuild_graph(placements: DataFrame, dim_asset: DataFrame, path: str) -> None:
    """Replace the whole stored graph: ``<path>/vertices`` and ``<path>/edges``."""
    hierarchy_vertices(placements, dim_asset).write.mode("overwrite").parquet(f"{path}/vertices")
    hierarchy_edges(placements).write.mode("overwrite").parquet(f"{path}/edges")


def hierarchy_edges(placements: DataFrame) -> DataFrame:
    """CONTAINS edges: site to building and building to asset."""
    return labelled_edges(placements).select(
        "src", "dst", F.lit("CONTAINS").alias("relationship"))


def _closure(edges: DataFrame) -> DataFrame:
    """(label, id, anc_label, ancestor, depth) for every ancestor of a vertex."""
    step = edges.select(F.col("dst_label").alias("label"), F.col("dst").alias("id"),
                        F.col("src_label").alias("anc_label"), F.col("src").alias("ancestor"),
                        F.lit(1).alias("depth"))
    up = edges.select(F.col("dst_label").alias("anc_label"), F.col("dst").alias("ancestor"),
                      F.col("src_label").alias("next_label"), F.col("src").alias("next"))
    keys = ["label", "id", "anc_label", "ancestor"]
    shared_folder(edges.sparkSession)  # checkpoints go to the cluster's shared folder
    found = step.checkpoint()
    frontier = found
    while frontier.take(1):
        nxt = (frontier.join(up, ["anc_label", "ancestor"])
               .select("label", "id", F.col("next_label").alias("anc_label"),
                       F.col("next").alias("ancestor"), (F.col("depth") + 1).alias("depth"))
               .dropDuplicates(keys)
               .join(found.select(*keys), keys, "left_anti"))
        frontier = nxt.checkpoint()
        found = found.unionByName(frontier).checkpoint()
    return found


def hierarchy_ancestors(placements: DataFrame) -> DataFrame:
    """Every vertex with each ancestor and the number of steps up to it."""
    return _closure(labelled_edges(placements)).select("id", "ancestor", "depth")


def hierarchy_energy_rollup(placements: DataFrame, dim_asset: DataFrame,
                            fact_energy: DataFrame) -> DataFrame:
    """Energy of each vertex and everything it contains.

    Energy is first summed per asset, so the join with the closure carries one
    row per asset; containment comes from placements only.
    """
    vertices = hierarchy_vertices(placements, dim_asset).select("label", "id")
    per_asset = (fact_energy.where(F.col("asset_id").isNotNull())
                 .groupBy("asset_id").agg(F.sum("energy_kwh").alias("energy"),
                                          F.count("energy_kwh").alias("n")))
    closure = _closure(labelled_edges(placements)).where(F.col("label") == "Asset")
    holders = (closure.select(F.col("id").alias("asset_id"), F.col("anc_label").alias("label"),
                              F.col("ancestor").alias("id"))
               .unionByName(vertices.where(F.col("label") == "Asset")
                            .select(F.col("id").alias("asset_id"), "label", "id")))
    sums = (holders.join(per_asset, "asset_id")
            .groupBy("label", "id")
            .agg(F.sum("energy").alias("energy"), F.sum("n").alias("n")))
    energy = F.when(F.col("n") > 0, F.col("energy")).cast(DecimalType(20, 2))
    return vertices.join(sums, ["label", "id"], "left").select("label", "id",
                                                               energy.alias("energy"))
