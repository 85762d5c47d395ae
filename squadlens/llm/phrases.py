"""Collocations: phrases of two or three words that keep together, the best of each language.

A phrase is as strong as its weakest cut. Cut into two parts that occur l and r times, a
phrase that occurs a times scores a * a / (l * r); 1 means that neither part occurs alone.

Phrases are grown from their beginnings, best first. Counts of single words bound what can
become of them: a phrase occurs no more often than its rarest word, so it scores no more
than that word's count over the count of its first or last word. All phrases are counted
whose bound reaches a bar. When enough phrases of a language survive above the bar, nothing
that wasn't counted can be among its best, ties included, and the language is settled. For
the others the bar is lowered, at last to 0.

Words are counted as 64-bit names that hold their language. Spellings are looked up at the
end, for the words of the phrases found. The bounds that tasks hold have a fixed size, so
they let more pass when there are more words; what passes is counted exactly all the same.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlens.llm.bitmaps import bitmap, holds
from squadlens.llm.words import hash_spans, mix, text_slices, word_bounds
from squadlens.session import cut_lineage

LEAST_COUNT = 10
SWALLOWED_PERCENT = 50
BEST = 2000
MILLION = 1_000_000
#: Scores in millionths that phrases are looked for above, one after the other.
BARS = (100_000, 3_000, 0)
FILTER_BITS = 24
LANGUAGE_BITS = 16
#: Tasks hold the counts of so many words at most, the most frequent ones.
HELD_WORDS = 1 << 19
#: Counts are held as logarithms, with so many steps for each doubling.
STEPS = 5
#: Rows that a task gathers before it gives them on.
HELD_ROWS = 1 << 22
SALTS = 64

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_BLANK = _BREAK.copy()
_BLANK[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Slice:
    """The words of some texts: their names, and whether each goes on with the next in one piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> None:
        self.data, self.offsets = data, offsets
        self.starts, self.ends, firsts = word_bounds(data, offsets, _BLANK)
        self.langs = np.repeat(langs, np.diff(firsts))

    @cached_property
    def names(self) -> np.ndarray:
        return mix(hash_spans(self.data, self.starts, self.ends) ^ self.langs.view(np.uint64)).view(np.int64)

    @cached_property
    def goes_on(self) -> np.ndarray:
        breaks = np.zeros(len(self.data) + 1, np.int32)
        breaks[:-1] = _BREAK[self.data]
        breaks[self.offsets] += 1
        pieces = np.cumsum(breaks, dtype=np.int32)[self.starts]
        return pieces[1:] == pieces[:-1]

    def spelling(self, k: int) -> str:
        return _LOWER[self.data[self.starts[k]:self.ends[k]]].tobytes().decode()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for batch in batches:
        langs = batch["lang"].to_numpy()
        for first, end, data, offsets in text_slices(batch["text"]):
            yield _Slice(data, offsets, langs[first:end])


def _added(rows: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Rows that are equal in all columns but the last, as one row with the sum of the last."""
    *columns, n = map(np.concatenate, zip(*rows))
    key = columns[0]
    for column in columns[1:]:
        key = mix(key.view(np.uint64) + column.view(np.uint64)).view(np.int64)
    order = np.argsort(key)
    columns = [c[order] for c in columns]
    # Different rows with the same key can stay apart here; they are added up after the shuffle.
    firsts = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)])
    return [*(c[firsts] for c in columns), np.add.reduceat(n[order], firsts)]


def _counts(texts: DataFrame, columns: list[str], chosen: Callable[[_Slice], list[np.ndarray]]) -> DataFrame:
    """(*columns, n): how often each row of values occurs that `chosen` gives for a slice."""
    names = [*columns, "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for part in _slices(batches):
            values = chosen(part)
            if len(values[0]):
                waiting.append([*values, np.ones(len(values[0]), np.int64)])
                held += len(values[0])
            if held > HELD_ROWS:
                waiting = [_added(waiting)]
                held = len(waiting[0][0])
                if held > HELD_ROWS / 2:
                    yield pa.record_batch(list(map(pa.array, waiting[0])), names)
                    waiting, held = [], 0
        if held:
            yield pa.record_batch(list(map(pa.array, _added(waiting))), names)

    return texts.mapInArrow(count, ", ".join(f"{c} long" for c in names)).groupBy(*columns).agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("n") >= LEAST_COUNT)


def _cell(first: Column, last: Column) -> Column:
    return F.shiftrightunsigned(first.bitwiseXOR(F.shiftleft(last, 1)), 64 - FILTER_BITS)


def _cells(first: np.ndarray, last: np.ndarray | int = 0) -> np.ndarray:
    return ((first ^ last << 1).view(np.uint64) >> np.uint64(64 - FILTER_BITS)).view(np.int64)


def _pair_cells(part: _Slice, first: np.ndarray) -> np.ndarray:
    return _cells(part.names[first], part.names[first + 1])


class _Cells:
    """A set of cells with one bit for each cell that there can be."""

    def __init__(self, cells: DataFrame) -> None:
        self.bits = np.array(bitmap(cells, FILTER_BITS).first()["bits"], np.int64).view(np.uint8)

    def __getitem__(self, cells: np.ndarray) -> np.ndarray:
        return (self.bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).view(bool)


class _Bounds:
    """How often each word occurs at most and at least, as logarithms in cells that words share; 0 for rare words."""

    def __init__(self, words: DataFrame) -> None:
        sizes = words.groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect()
        held, limit = 0, 1 << 62
        for row in sizes:
            held += row["count"]
            if held > HELD_WORDS:
                break
            limit = 1 << row["digits"] - 1
        cell = _cell(F.col("w1"), F.lit(0).cast("long")).alias("cell")
        self.frequent = _Cells(words.select(cell))
        # Counts have a quarter of the cells that words have.
        others = np.unpackbits(_Cells(words.where(F.col("n") < limit).select(cell)).bits, bitorder="little").reshape(-1, 4).any(axis=1)
        self.most = np.where(others, min(255, math.ceil(STEPS * math.log2(limit))), 0).astype(np.uint8)
        self.least = np.where(others, math.floor(STEPS * math.log2(LEAST_COUNT)), 255).astype(np.uint8)
        known = words.where(F.col("n") >= limit).select("w1", "n").toArrow()
        cells, counts = _cells(known["w1"].to_numpy()) >> 2, STEPS * np.log2(known["n"].to_numpy())
        np.maximum.at(self.most, cells, np.ceil(counts).astype(np.uint8))
        np.minimum.at(self.least, cells, np.floor(counts).astype(np.uint8))

    def reached(self, names: np.ndarray, first: np.ndarray, words: int, bar: int) -> np.ndarray:
        """Whether the phrases of so many words that begin at `first` can reach the bar."""
        cells = _cells(names)
        most = self.most[cells >> 2].astype(np.int16) * self.frequent[cells]
        least = self.least[cells >> 2].astype(np.int16)
        rarest = np.min([most[first + k] for k in range(words)], axis=0)
        level = STEPS * math.log2(bar / MILLION) if bar else -math.inf
        return (rarest > 0) & (rarest - np.maximum(least[first], least[first + words - 1]) >= level)


def _score(a: Column, left: Column, right: Column) -> Column:
    """Exact for counts of up to fourteen digits."""
    a, left, right = (c.cast("decimal(14,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(MILLION).cast("decimal(7,0)") * (a * a), left * right)


def _with_word(rows: DataFrame, words: DataFrame, word: str, *names: str) -> DataFrame:
    """Add the count of one of the words, and its language if two names are given."""
    return rows.join(words.select(F.col("w1").alias(word), *[F.col(c).alias(name) for c, name in zip(("n", "lang"), names)]), word)


def _pairs(texts: DataFrame, words: DataFrame, bounds: Broadcast, bar: int) -> DataFrame:
    """(w1, w2, n, f1, lang, f2, score) of all pairs that can reach the bar."""
    def chosen(part: _Slice) -> list[np.ndarray]:
        first = np.flatnonzero(part.goes_on)
        first = first[bounds.value.reached(part.names, first, 2, bar)]
        return [part.names[first], part.names[first + 1]]

    rows = _with_word(_with_word(_frequent(_counts(texts, ["w1", "w2"], chosen)), words, "w1", "f1", "lang"), words, "w2", "f2")
    return rows.withColumn("score", _score(F.col("n"), F.col("f1"), F.col("f2")))


def _triples(texts: DataFrame, words: DataFrame, pairs: DataFrame, bounds: Broadcast, bar: int) -> DataFrame:
    """(w1, w2, w3, n, f1, lang, f3) of three words that can reach the bar, or swallow a pair that does."""
    cell = _cell(F.col("w1"), F.col("w2")).alias("cell")
    filters = pairs.sparkSession.sparkContext.broadcast((_Cells(pairs.select(cell)), _Cells(pairs.where(F.col("score") >= bar).select(cell))))

    def chosen(part: _Slice) -> list[np.ndarray]:
        counted, strong = filters.value
        every = np.arange(len(part.names) - 1)
        cells = _pair_cells(part, every)
        # A pair that wasn't counted may be frequent all the same.
        alive = part.goes_on & (counted[cells] | ~bounds.value.reached(part.names, every, 2, bar))
        first = np.flatnonzero(alive[:-1] & alive[1:])
        wanted = strong[cells[first]] | strong[cells[first + 1]] | bounds.value.reached(part.names, first, 3, bar)
        first = first[wanted]
        return [part.names[first + k] for k in range(3)]

    return _with_word(_with_word(_frequent(_counts(texts, ["w1", "w2", "w3"], chosen)), words, "w1", "f1", "lang"), words, "w3", "f3")


def _survivors(texts: DataFrame, words: DataFrame, bounds: Broadcast, bar: int) -> DataFrame:
    """(lang, w1, w2, w3, a, l, r, score) of all phrases that reach the bar and aren't swallowed."""
    pairs = cut_lineage(_pairs(texts, words, bounds, bar))
    triples = cut_lineage(_triples(texts, words, pairs, bounds, bar))
    parts = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("part"), F.col("n").alias("longer"))
    longest = parts.groupBy("part.w1", "part.w2").agg(F.max("longer").alias("longer"))
    shorter = pairs.where(F.col("score") >= bar).join(longest, ["w1", "w2"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * SWALLOWED_PERCENT))

    grown = triples.where(F.col("n") * MILLION >= F.greatest("f1", "f3") * bar)
    needed = grown.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("part")).select("part.*").distinct()
    counted = pairs.select("w1", "w2", "n")
    missing = cut_lineage(needed.join(counted, ["w1", "w2"], "left_anti"))
    if not missing.isEmpty():
        wanted = pairs.sparkSession.sparkContext.broadcast(_Cells(missing.select(_cell(F.col("w1"), F.col("w2")).alias("cell"))))

        def chosen(part: _Slice) -> list[np.ndarray]:
            first = np.flatnonzero(part.goes_on)
            first = first[wanted.value[_pair_cells(part, first)]]
            return [part.names[first], part.names[first + 1]]

        counted = counted.unionByName(_counts(texts, ["w1", "w2"], chosen).join(missing, ["w1", "w2"]))
    counted = cut_lineage(counted.join(needed, ["w1", "w2"]))
    grown = grown.join(counted.withColumnRenamed("n", "p"), ["w1", "w2"]).join(
        counted.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("q")), ["w2", "w3"])
    grown = grown.withColumn("early", _score(F.col("n"), F.col("f1"), F.col("q"))).withColumn("late", _score(F.col("n"), F.col("p"), F.col("f3")))
    longer = grown.select("lang", "w1", "w2", "w3", F.col("n").alias("a"), *[
        F.when(F.col("early") <= F.col("late"), F.col(one)).otherwise(F.col(two)).alias(name)
        for one, two, name in (("f1", "p", "l"), ("q", "f3", "r"), ("early", "late", "score"))])
    return longer.where(F.col("score") >= bar).unionByName(shorter.select(
        "lang", "w1", "w2", F.lit(None).cast("long").alias("w3"), F.col("n").alias("a"), F.col("f1").alias("l"), F.col("f2").alias("r"), "score"))


def _spellings(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(word, spelling) of these words, read from the texts."""
    wanted = words.sparkSession.sparkContext.broadcast(_Cells(words.select(_cell(F.col("word"), F.lit(0).cast("long")).alias("cell"))))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in _slices(batches):
            at = np.flatnonzero(wanted.value[_cells(part.names)])
            names, first = np.unique(part.names[at], return_index=True)
            new = {n: part.spelling(k) for n, k in zip(names.tolist(), at[first].tolist()) if n not in seen}
            if len(seen) < HELD_ROWS:
                seen.update(new)
            if new:
                yield pa.record_batch([pa.array(list(new), pa.int64()), pa.array(list(new.values()), pa.string())], ["word", "spelling"])

    return texts.mapInArrow(spell, "word long, spelling string").join(words, "word").dropDuplicates(["word"])


def _leading(rows: DataFrame, best: int, place: Column, *order: Column) -> DataFrame:
    """The rows up to place `best` within each of many parts of a language, so that no task gets all of its rows."""
    part = F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(SALTS))
    return rows.withColumn("_place", place.over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("_place") <= best).drop("_place")


def best_phrases(docs: DataFrame, best: int = BEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's strongest phrases.

    `a` counts the phrase, `l` and `r` the parts of its weakest cut, `n` all words of the
    language; `score` is in millionths, rounded down. Equal scores are ranked by count and
    then by the phrase. Pieces end at punctuation and line ends, and A-Z count as a-z. A pair
    is left out if a longer phrase covers at least half of its occurrences.

    Documents without a language count as `und`, null texts as empty. A language without
    phrases that occur ten times has no rows. Repeated rows count each time.
    """
    named = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    languages = named.select("lang").distinct().select(F.xxhash64("lang").alias("lang"), F.col("lang").alias("_lang"))
    texts = named.select("text", F.xxhash64("lang").alias("lang"))
    every = _counts(texts, ["lang", "w1"], lambda part: [part.langs, part.names])
    every = cut_lineage(every.groupBy("lang", F.when(F.col("n") >= LEAST_COUNT, F.col("w1")).alias("w1")).agg(F.sum("n").alias("n")))
    sizes = every.groupBy("lang").agg(F.sum("n").alias("n"))
    words = every.where("w1 is not null")
    bounds = docs.sparkSession.sparkContext.broadcast(_Bounds(words))

    found, open_texts, unsettled = None, texts, None
    for bar in BARS:
        rows = _survivors(open_texts, words, bounds, bar)
        # The filter on texts can let others pass, whose phrases are known.
        rows = cut_lineage(rows.join(unsettled, "lang", "left_semi") if unsettled else rows)
        counts = rows.groupBy("lang").count()
        settled = counts.where((F.col("count") >= best) | F.lit(bar == 0)).select("lang")
        kept = rows.join(settled, "lang", "left_semi")
        found = found.unionByName(kept) if found else kept
        if bar:
            unsettled = cut_lineage((unsettled if unsettled else sizes.select("lang")).join(settled, "lang", "left_anti"))
            if unsettled.isEmpty():
                break
            cell = F.shiftrightunsigned("lang", 64 - LANGUAGE_BITS)
            bits = cut_lineage(bitmap(unsettled.select(cell.alias("cell")), LANGUAGE_BITS))
            open_texts = texts.withColumn("_open", bits.scalar()).where(holds(F.col("_open"), cell)).drop("_open")

    strength = [F.desc("score"), F.desc("a")]
    chosen = cut_lineage(_leading(found, best, F.rank(), *strength))
    spellings = cut_lineage(_spellings(texts, chosen.select(F.explode(F.array("w1", "w2", "w3")).alias("word")).where("word is not null").distinct()))
    for k in (1, 2, 3):
        chosen = chosen.join(spellings.select(F.col("word").alias(f"w{k}"), F.col("spelling").alias(f"s{k}")), f"w{k}", "left")
    spelled = _leading(chosen.withColumn("phrase", F.concat_ws(" ", "s1", "s2", "s3")), best, F.row_number(), *strength, F.col("phrase"))
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*strength, "phrase")).cast("long")).where(F.col("rank") <= best)
    return ranked.join(sizes, "lang").join(languages, "lang").select(F.col("_lang").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
