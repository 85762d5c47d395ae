"""Mix document sources to target weights by systematic sampling.

Sizes are words. Sources in code-point order (null last) weigh 1, 2, 3, 1, 2, 3, ...
and share the size of the whole table. No source is repeated more than `max_repeat`
times: what a source can't take is shared among the others by weight.

Within a source every document is expected to be taken target / source size times.
These expected copies are summed up along the documents, one random offset is added,
and a document is taken once for each integer that its own stretch of the sum crosses.
The documents lie in random order. A source has several draws, each with its own offset
and order; the one whose words come closest to the target is used.

Only built-in functions are used; the result depends on the rows and the seed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlens.llm.numbering import number_rows, salt
from squadlens.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = 3
#: One draw each: steps through a source's documents, primes so that every document is met once.
STRIDES = [n for n in range(1009, 1500) if all(n % k for k in range(2, 39))][:48]


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeat: int = 3) -> DataFrame:
    """(source, source_size, _rows, target) from rows with `source` and `size`.

    The share per unit of weight at which the caps are just respected is found in one
    pass over the sources, ordered by how soon their cap binds: it is the largest of
    (what is left when all earlier sources are at their cap) / (weight that is left).
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    in_order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("_weight", (in_order - 1) % WEIGHTS + 1).withColumn("_cap", F.col("source_size") * max_repeat)
    every = Window.partitionBy()
    earlier = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0))
    weight_left = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0))
    shares = weighed.withColumn("_share", left / weight_left)
    level = F.max("_share").over(every)
    return shares.select("source", "source_size", "_rows", F.least(level * F.col("_weight"), F.col("_cap").cast("double")).alias("target"))


def _offset(seed: int, draw: Column) -> Column:
    """A random number from 0 to 1 for a draw in a source."""
    return F.pmod(F.xxhash64(F.lit(seed), draw, F.coalesce("source", F.lit(""))), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _taken(seed: int, draw: Column, stride: Column) -> Column:
    """How many integers a document's stretch of the expected copies crosses, in the order that a stride gives."""
    place = F.when(F.col("_rows") % stride > 0, F.col("_place") * stride % F.col("_rows")).otherwise(F.col("_place"))
    expected, offset = F.col("_expected"), _offset(seed, draw)
    return (F.floor((place + 1) * expected + offset) - F.floor(place * expected + offset)).cast("long")


def sample_copies(docs: DataFrame, seed: int = 1, max_repeat: int = 3) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row; null text has size 0."""
    sizes = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size")))
    shuffled = sizes.withColumn("_order", F.xxhash64("doc_id", F.lit(seed)))
    placed = number_rows(shuffled.withColumn("_part", salt(sizes.count(), "_order")), "source", ["_part"], ["_order", "doc_id", "size"], "_place")
    targets = source_targets(sizes, max_repeat).withColumnRenamed("source", "_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    joined = cut_lineage(placed.join(targets, placed["source"].eqNullSafe(targets["_source"])).withColumn("_expected", expected).drop("_source", "_order", "_part"))

    gaps = joined.groupBy(F.col("source").alias("_source")).agg(F.array(*[
        F.abs(F.sum(_taken(seed, F.lit(draw), F.lit(stride)) * F.col("size")) - F.first("target")) for draw, stride in enumerate(STRIDES)]).alias("_gaps"))
    drawn = gaps.select("_source", (F.array_position("_gaps", F.array_min("_gaps")) - 1).cast("int").alias("_draw"))
    chosen = joined.join(drawn, joined["source"].eqNullSafe(drawn["_source"]))
    stride = F.element_at(F.array(*map(F.lit, STRIDES)), F.col("_draw") + 1)
    return chosen.select("doc_id", "source", "size", "source_size", "target", _taken(seed, F.col("_draw"), stride).alias("copies"))


def mix_sources(docs: DataFrame, seed: int = 1, max_repeat: int = 3) -> DataFrame:
    """`docs` as the mix takes them: each row as often as its copies, all columns kept."""
    taken = sample_copies(docs, seed, max_repeat).groupBy(F.col("doc_id").alias("id")).agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")).where("copies > 0")
    joined = docs.select(F.struct("*").alias("doc"), "doc_id").join(taken, F.col("doc_id").eqNullSafe(F.col("id")))
    # Rows that share an id take its copies in equal parts, rounded up.
    copies = F.sequence(F.lit(1), F.ceil(F.col("copies") / F.col("rows")))
    return joined.select("doc", F.explode(copies)).select("doc.*")
