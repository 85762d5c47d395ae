"""Deal documents into shards of near equal bytes, equal texts together.

A document's size is its UTF-8 bytes plus a record header of 8; null text has no bytes.
Groups of equal texts are dealt largest first, each to the least loaded shard, which a
heap finds. Groups that hold more than a thousandth of a shard are dealt first, in one
heap; there can't be many of them. The others are spread over cells of bounded size.
Each cell deals its own groups, with its share of the first loads already in the heap,
so every cell levels out the same shards.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.llm.numbering import number_rows, salt
from squadlens.session import cut_lineage

HEADER_BYTES = 8
LARGE_PART = 1000
GROUPS_PER_CELL = 100_000


def deal(sizes: list[float], loads: list[float]) -> list[int]:
    """The shard of each size, which come largest first; `loads` is what the shards hold before."""
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    shards = []
    for size in sizes:
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        shards.append(shard)
    return shards


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row; slots count from 0 in each shard."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("_group")))
    groups = cut_lineage(rows.groupBy("_group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("_rows")))
    count, total, n_rows = groups.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    large_size = total / (shards * LARGE_PART)

    # At most shards * LARGE_PART groups can be as large as this.
    large = groups.where(F.col("size") > large_size).toPandas().sort_values(["size", "_group"], ascending=[False, True])
    large["shard"] = deal(large["size"].tolist(), [0.0] * shards)
    loads = large.groupby("shard")["size"].sum().reindex(range(shards), fill_value=0)
    dealt = spark.createDataFrame(
        [(bytes(g), int(s)) for g, s in zip(large["_group"], large["shard"])], "_group binary, shard int")

    cells = count // GROUPS_PER_CELL + 1
    shares = [float(x) / cells for x in loads]

    def deal_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["size", "_group"], ascending=[False, True])
        return pd.DataFrame({"_group": cell["_group"], "shard": deal(cell["size"].tolist(), shares)})

    small = groups.where(F.col("size") <= large_size).select("_group", "size").withColumn("_cell", F.pmod(F.xxhash64("_group"), F.lit(cells)))
    dealt = dealt.unionByName(small.groupBy("_cell").applyInPandas(deal_cell, "_group binary, shard int"))
    placed = rows.join(dealt, "_group").withColumn("_part", salt(n_rows, "doc_id", "_group"))
    return number_rows(placed, "shard", ["_part"], ["doc_id"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
