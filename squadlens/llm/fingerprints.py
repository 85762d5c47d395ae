"""Document fingerprints from a lexicon's middle band, hashed over random subsets of it.

A term is a word's cell in a table of 2 ** CELL_BITS cells. The lexicon holds the terms
that are neither in too many nor in too few documents of the corpus. A document's terms
in the lexicon are sorted and hashed, once whole and once for each of many random
subsets of the lexicon. Texts with the same terms agree in all hashes; an edit changes
only the hashes of subsets that hold an edited term.

The subsets come in FAMILIES; within one, each subset is a random half of the one before.
Texts of any length so have some subsets in which only a few of their terms lie, and it
is there that texts with many edits still agree. These count most in the likeness.

Only built-in functions are used. The lexicon is a bitmap of fixed size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlens.llm.bitmaps import bitmap, holds
from squadlens.session import cut_lineage

CELL_BITS = 22
MOST_DOCUMENTS = 0.05
FEWEST_DOCUMENTS = 0.001
FAMILIES = 8
HALVINGS = 8
HEX_DIGITS = 4


def terms(text: Column) -> Column:
    """The distinct terms of a text."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.shiftrightunsigned(F.xxhash64(word), 64 - CELL_BITS)))


def lexicon(texts: DataFrame, fewest: float = FEWEST_DOCUMENTS, most: float = MOST_DOCUMENTS) -> DataFrame:
    """The bitmap of the terms in the band.

    `fewest` and `most` are shares of the documents. A term of a single document is never in.
    """
    count = texts.count()
    found = texts.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = found.where(F.col("count").between(max(2, fewest * count), max(2, most * count)))
    return bitmap(band.select(F.col("term").alias("cell")), CELL_BITS)


def _half(chosen: Column, family: int, halving: int) -> Column:
    """Those of the terms that a random half of the lexicon holds."""
    return F.filter(chosen, lambda term: F.getbit(F.xxhash64(term, F.lit(family)), F.lit(halving)) == 1)


def _short_hash(chosen: Column) -> Column:
    """A few hex digits for a set of terms; none for the empty set."""
    digits = F.right(F.lpad(F.hex(F.xxhash64(chosen)), 16, "0"), F.lit(HEX_DIGITS))
    return F.when(F.size(chosen) > 0, digits).otherwise("")


def with_fingerprint(df: DataFrame, text: str, bits: str, to: str) -> DataFrame:
    """Add `to`, the hashes of the text in column `text`: the whole lexicon's, then those of the subsets.

    A text without terms in the lexicon is described by all its terms instead.
    """
    columns = df.columns
    inside = F.filter("_all", lambda term: holds(F.col(bits), term))
    df = df.withColumn("_all", terms(F.col(text))).withColumn("_known", inside)
    df = df.withColumn("_0", F.array_sort(F.when(F.size("_known") > 0, F.col("_known")).otherwise(F.col("_all"))))
    hashes = [F.lpad(F.hex(F.xxhash64("_0")), 16, "0")]
    names = ["_0"] * FAMILIES
    for halving in range(1, HALVINGS + 1):
        halves = {f"_{family}_{halving}": _half(F.col(names[family]), family, halving) for family in range(FAMILIES)}
        df, names = df.withColumns(halves), list(halves)
        hashes += [_short_hash(F.col(name)) for name in names]
    return df.select(*columns, F.array(*hashes).alias(to))


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1: the weighted share of subsets with equal hashes, of those that either text has terms in.

    Each halving doubles a subset's weight. Fingerprints that are equal as a whole have 1.
    """
    def total(which) -> Column:
        parts = []
        for halving in range(HALVINGS):
            first = 2 + halving * FAMILIES
            pairs = F.zip_with(F.slice(one, first, FAMILIES), F.slice(other, first, FAMILIES), which)
            parts.append(F.size(F.filter(pairs, lambda hit: hit)) * float(2 ** halving))
        return reduce(Column.__add__, parts)

    used = total(lambda a, b: (a != "") | (b != ""))
    same = total(lambda a, b: (a != "") & (a == b))
    return F.when(one == other, 1.0).when(used > 0, same / used).otherwise(0.0)


def following(rows: DataFrame) -> DataFrame:
    """For rows with doc_id and _row, the `_row` that follows each in order of doc_id, and the first after the last.

    Rows are sorted by ranges; only each range's first row is looked at across ranges.
    """
    placed = cut_lineage(rows.orderBy(F.col("doc_id").asc_nulls_last(), "_row").withColumn("_range", F.spark_partition_id()))
    order = [F.col("doc_id").asc_nulls_last(), F.col("_row")]
    firsts = placed.groupBy("_range").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_first"))
    ranges = Window.orderBy("_range")
    onwards = firsts.select("_range", F.coalesce(F.lead("_first").over(ranges), F.first("_first").over(
        ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_onwards"))
    inner = placed.withColumn("_next", F.lead("_row").over(Window.partitionBy("_range").orderBy(*order)))
    return inner.join(onwards, "_range").select(*rows.columns, F.coalesce("_next", "_onwards").alias("_next"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text after an edit that replaces its last quarter.

    The last floor(n_chars / 4) characters give way to the first as many of the next
    document in order of doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and the likeness of the fingerprint to that of the edited text
    (near_edited) and of the next document (near_next). Null text counts as empty, and
    null ids come last. Rows equal in id and text follow the same document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("_row", F.xxhash64("doc_id", "text"))
    narrow = cut_lineage(following(keyed.select("doc_id", "_row", F.char_length("text").cast("long").alias("n_chars")).distinct()))
    texts = keyed.select("_row", "text")
    bits = cut_lineage(lexicon(texts))

    wanted = narrow.select(F.col("_next").alias("_row"), F.col("_row").alias("_for"), F.floor(F.col("n_chars") / 4).cast("int").alias("_cut"))
    heads = texts.join(wanted, "_row").select(F.col("_for").alias("_row"), F.left("text", F.col("_cut")).alias("_head")).dropDuplicates(["_row"])
    edited = texts.join(heads, "_row").withColumn("_edited", F.concat(
        F.left("text", F.char_length("text") - F.floor(F.char_length("text") / 4).cast("int")), "_head"))
    marked = with_fingerprint(edited.withColumn("_bits", bits.scalar()), "text", "_bits", "_own")
    marked = with_fingerprint(marked, "_edited", "_bits", "_other")
    prints = cut_lineage(marked.select("_row", F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"), "_own", "_other"))

    after = prints.select(F.col("_row").alias("_next"), F.col("_own").alias("_after")).dropDuplicates(["_next"])
    joined = prints.join(narrow, "_row").join(after, "_next")
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", F.array_join("_own", ".").alias("fingerprint"), F.array_join("_other", ".").alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_other")).alias("near_edited"), likeness(F.col("_own"), F.col("_after")).alias("near_next"))
