"""Link analysis: how much influence each node of a weighted directed graph receives (PageRank)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.session import cut_lineage

DAMPING = 0.85
#: Relative error of the smallest possible influence.
TOLERANCE = 1e-8
#: Links that are worked on in memory, 24 bytes each. Larger graphs are joined and summed by Spark.
LINKS_IN_MEMORY = 2_000_000


def influence(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, influence) for each row of `nodes`, which has distinct non-null nodes.

    `links` has src, dst and weight, one row for each pair of nodes. A node hands 85% of its
    influence to its destinations by weight, or to all nodes alike if it has none; the rest
    is shared evenly. All influences sum to 1.

    A step shrinks the error by 0.85, so the last change tells how far the solution can be.
    """
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(None).cast("double").alias("influence"))
    shares = links.join(links.groupBy("src").agg(F.sum("weight").alias("_all")), "src").select("src", "dst", (F.col("weight") / F.col("_all")).alias("share"))
    shares = cut_lineage(shares)
    enough = TOLERANCE * (1 - DAMPING) ** 2 / n
    if max(n, shares.count()) <= LINKS_IN_MEMORY:
        return _in_memory(nodes, shares, n, enough)
    return _by_joins(nodes, shares, n, enough)


def _in_memory(nodes: DataFrame, shares: DataFrame, n: int, enough: float) -> DataFrame:
    names = nodes.select("node").toArrow()["node"].to_pylist()
    places = {name: k for k, name in enumerate(names)}
    table = shares.toArrow()
    src, dst = (np.array([places[x] for x in table[c].to_pylist()], np.int64) for c in ("src", "dst"))
    share, ranks, change = table["share"].to_numpy(), np.full(n, 1 / n), 1.0
    ends = np.ones(n, bool)
    ends[src] = False
    while change > enough:
        received = np.bincount(dst, ranks[src] * share, n) + ranks[ends].sum() / n
        following = (1 - DAMPING) / n + DAMPING * received
        change, ranks = np.abs(following - ranks).sum(), following
    ranks /= ranks.sum()
    return nodes.sparkSession.createDataFrame(list(zip(names, ranks.tolist())), f"node {nodes.schema['node'].dataType.simpleString()}, influence double")


def _by_joins(nodes: DataFrame, shares: DataFrame, n: int, enough: float) -> DataFrame:
    senders = shares.select(F.col("src").alias("node"), F.lit(True).alias("sends")).distinct()
    ranks = cut_lineage(nodes.select("node").join(senders, "node", "left").select("node", "sends", F.lit(1 / n).alias("influence")))
    change = 1.0
    while change > enough:
        unsent = ranks.where("sends is null").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        received = shares.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("influence") * F.col("share")).alias("_received"))
        base = (1 - DAMPING) / n + DAMPING * unsent / n
        following = cut_lineage(ranks.join(received, "node", "left").select(
            "node", "sends", F.col("influence").alias("_before"), (F.lit(base) + DAMPING * F.coalesce("_received", F.lit(0.0))).alias("influence")))
        change = following.agg(F.sum(F.abs(F.col("influence") - F.col("_before")))).first()[0]
        ranks = following.drop("_before")
    return ranks.select("node", "influence")
