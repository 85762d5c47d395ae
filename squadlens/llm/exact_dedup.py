"""Exact deduplication of documents through a cuckoo-filter index of text digests.

Texts are equal when their UTF-8 bytes are; null counts as the empty text. Of equal
texts the row with the largest `doc_id` stays (null is smallest; of rows that also
share the id, one stays).

Spark computes the digests and shuffles only digests. Each task folds its rows into an
index before the shuffle, so a text that makes up a third of the table arrives as one
row per task, and once more behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.llm.cuckoo import CuckooIndex
from squadlens.session import cut_lineage

ENTRIES_BEFORE_SHUFFLE = 200_000
GROUPS = "text_sha256 string, keep_id long, group_size long"


def _entries(index: CuckooIndex) -> pd.DataFrame:
    rows = [(digest, keep, size) for digest, (keep, size) in index]
    return pd.DataFrame(rows, columns=["text_sha256", "keep_id", "group_size"]).astype({"keep_id": "Int64"})


def _fold(batches: Iterator[pd.DataFrame], limit: int | None) -> Iterator[pd.DataFrame]:
    """One row per digest. With `limit`, the index is handed on and emptied whenever it grows past it."""
    index = CuckooIndex()
    for batch in batches:
        ids = batch["keep_id"].astype("Int64").astype(object).where(batch["keep_id"].notna(), None)
        for digest, keep, size in zip(batch["text_sha256"], ids, batch["group_size"]):
            if known := index.get(digest):
                keep = max((x for x in (keep, known[0]) if x is not None), default=None)
                size += known[1]
            index.put(digest, (keep, size))
        if limit and len(index) > limit:
            yield _entries(index)
            index = CuckooIndex()
    yield _entries(index)


def text_digests(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_sha256", F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))


def build_index(digests: DataFrame) -> DataFrame:
    """(text_sha256, keep_id, group_size): the live digests of rows with doc_id and text_sha256."""
    rows = digests.select("text_sha256", F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    partial = rows.mapInPandas(lambda batches: _fold(batches, ENTRIES_BEFORE_SHUFFLE), GROUPS)
    return partial.repartition("text_sha256").mapInPandas(lambda batches: _fold(batches, None), GROUPS)


def update_index(index: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The index after documents were added and texts were taken out.

    `added` has doc_id and text_sha256, `removed` the text_sha256 of texts that are to be
    forgotten. Removal comes first, so a text in both starts anew. Digests that aren't
    live are ignored. The index keeps the shape that `build_index` returns.
    """
    changes = build_index(added).withColumn("_step", F.lit(2)).unionByName(index.withColumn("_step", F.lit(0))).unionByName(
        removed.select("text_sha256", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size"), F.lit(1).alias("_step")).distinct())

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        live = CuckooIndex()
        for batch in batches:
            ids = batch["keep_id"].astype("Int64").astype(object).where(batch["keep_id"].notna(), None)
            for digest, keep, size, step in zip(batch["text_sha256"], ids, batch["group_size"], batch["_step"]):
                if step == 1:
                    live.remove(digest)
                    continue
                if known := live.get(digest):
                    keep = max((x for x in (keep, known[0]) if x is not None), default=None)
                    size += known[1]
                live.put(digest, (keep, size))
        yield _entries(live)

    return changes.repartition("text_sha256").sortWithinPartitions("text_sha256", "_step").mapInPandas(apply, GROUPS)


def find_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of `docs`."""
    digests = cut_lineage(text_digests(docs).select("doc_id", "text_sha256", F.monotonically_increasing_id().alias("_row")))
    # Of rows that share text and id, the first stays. With these known beforehand, nothing has
    # to gather a text's rows after the last join, and Spark can split it where a text is hot.
    firsts = digests.groupBy("text_sha256", F.col("doc_id").alias("_id")).agg(F.min("_row").alias("_first"))
    index = build_index(digests)
    stays = index.join(firsts, (index["text_sha256"] == firsts["text_sha256"]) & index["keep_id"].eqNullSafe(firsts["_id"])).select(index["*"], "_first")
    return digests.join(stays, "text_sha256").select("doc_id", "keep_id", "group_size", (F.col("_row") == F.col("_first")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each text, all columns kept."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), digest.alias("text_sha256"))
    repeated = cut_lineage(build_index(cut_lineage(rows.select("doc_id", "text_sha256"))).where("group_size > 1"))
    found = rows.join(repeated, "text_sha256", "left")
    unique = found.where(F.col("group_size").isNull())
    # Of each repeated text only the rows that carry the id to keep are left; these are few.
    stays = found.where(F.col("group_size").isNotNull() & F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return unique.unionByName(stays.dropDuplicates(["text_sha256"])).select("doc.*")
