"""Connected components of an undirected graph held as DataFrames.

Every node points to a smaller node of its component, at first to itself. Each round,
the smallest pointer among a node's neighbours is offered to the node and to the node
it points to, and then every pointer is replaced by its target's pointer. This merges
whole trees at once and halves their height, so long chains need few rounds. Rounds go
on until nothing changes; then each node points to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, component_size) for every node.

    `nodes` has one column `node`; `edges` has `src` and `dst`. Edges are undirected;
    isolated nodes are their own component. A component is named after its smallest node
    (by binary string order for text nodes).
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = cut_lineage(both.where(F.col("src") != F.col("dst")).distinct())
    linked = links.select(F.col("src").alias("node")).distinct()
    labels = cut_lineage(linked.withColumn("label", F.col("node")))
    changed = True
    while changed:
        labels, changed = _merge_trees(links, labels)
    all_nodes = nodes.select("node").where(F.col("node").isNotNull()).distinct().join(labels, "node", "left")
    named = all_nodes.select("node", F.coalesce("label", "node").alias("component"))
    sizes = named.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return named.join(sizes, "component").select("node", "component", "component_size")


def _merge_trees(links: DataFrame, labels: DataFrame) -> tuple[DataFrame, bool]:
    """The labels after one round, and whether any of them changed."""
    near = links.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("near")), "dst")
    offers = near.groupBy(F.col("src").alias("node")).agg(F.min("near").alias("near")).join(labels, "node")
    hooks = offers.select(F.explode(F.array("node", "label")).alias("node"), F.col("near").alias("label"))
    hooked = cut_lineage(labels.unionByName(hooks).groupBy("node").agg(F.min("label").alias("label")))
    targets = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
    before = labels.select("node", F.col("label").alias("before"))
    after = cut_lineage(hooked.join(targets, "label").join(before, "node").select("node", F.col("next").alias("label"), "before"))
    return after.select("node", "label"), not after.where(F.col("label") != F.col("before")).isEmpty()
