"""Connected components of a large undirected graph with DataFrame joins.

Labels start as the node itself; each round every node takes the smallest label among itself
and its neighbours, then jumps to its label's label (pointer jumping), which shortens chains so
the number of rounds grows with the logarithm of the component diameter rather than the
diameter. Every round is written to the checkpoint folder to cut the lineage, and the loop
stops when a round changes no label. Only the number of changed labels reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` -> ``(node, component)``, component = least node.

    Node values are compared in their natural (code-point for strings) order.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.where(F.col("src") != F.col("dst")).distinct())
    labels = materialize(nodes.select("node").distinct().withColumn("label", F.col("node")))
    changed = True
    while changed:
        neighbour = (
            both.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("n_label"))
        )
        stepped = labels.join(neighbour, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("n_label", "label")).alias("label")
        )
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        jumped = materialize(jumped)
        changed = not jumped.where(F.col("label") != F.col("old")).isEmpty()
        labels = jumped.drop("old")
    return labels.withColumnRenamed("label", "component")


def star_edges(df: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Edges linking every node of a group to the group's least node (no pairs within a group)."""
    members = df.select(group_col, node_col).where(F.col(group_col).isNotNull() & F.col(node_col).isNotNull()).distinct()
    hubs = members.groupBy(group_col).agg(F.min(node_col).alias("_hub"))
    return members.join(hubs, group_col).select(F.col(node_col).alias("src"), F.col("_hub").alias("dst"))
