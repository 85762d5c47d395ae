"""Texts that differ in one or two characters, found without comparing all pairs.

If two texts are at most two edits apart, deleting up to two characters from each can make
them equal. So each short text is listed under all that is left of it after such deletions,
and only texts that meet there are compared.

A long text would have too many of these. It is cut into pieces instead, of which two edits
touch at most two. It is listed under what is left without any two pieces, and looks for
shorter or equally long texts by the same of its own parts, moved as the edits move them.

These lists hold hashes and numbers of texts, as only the comparison has to be exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.session import cut_lineage

MOST_EDITS = 2
#: Texts of more characters are cut into pieces.
SHORT = 24
PIECES = 8
ROWS = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: _BACK[s] moves a hash of characters s places back.
_BACK = {s: np.uint64(pow(int(_BASE), -s, 1 << 64)) for s in range(-MOST_EDITS, MOST_EDITS + 1)}
_FIRST, _SECOND = np.triu_indices(PIECES, 1)
#: How far the edits in two pieces can move what follows each, in a text that doesn't get shorter.
_MOVES = [(a, b) for a in _BACK for b in _BACK if abs(a) + abs(b) <= MOST_EDITS and a + b >= 0]


def _sums(text: str) -> np.ndarray:
    """Polynomial hashes of the text's beginnings, from the empty one to the whole text."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(codes), _BASE, np.uint64)])
    return np.r_[np.zeros(1, np.uint64), np.cumsum(codes * powers[:-1])]


def shortened(text: str) -> np.ndarray:
    """Hashes of the text with up to two characters deleted."""
    sums = _sums(text)
    n, cut = len(sums) - 1, np.arange(len(sums) - 1)
    first, second = np.triu_indices(n, 1)
    once = sums[cut] + (sums[n] - sums[cut + 1]) * _BACK[1]
    twice = sums[first] + (sums[second] - sums[first + 1]) * _BACK[1] + (sums[n] - sums[second + 1]) * _BACK[2]
    return np.unique(np.concatenate([sums[-1:], once, twice])).view(np.int64)


def without_pieces(text: str, moves: list[tuple[int, int]]) -> np.ndarray:
    """Hashes of what is left of a text without any two of its pieces.

    For each of `moves`, the text hashed is one that this text comes from by edits in the two
    pieces; they moved what follows the first, and once more what follows the second.
    """
    sums, found = _sums(text), []
    for one, two in moves:
        n = len(sums) - 1 - one - two
        cuts = n * np.arange(PIECES + 1) // PIECES
        between = (sums[cuts[_SECOND] + one] - sums[cuts[_FIRST + 1] + one]) * _BACK[one]
        behind = (sums[-1] - sums[cuts[_SECOND + 1] + one + two]) * _BACK[one + two]
        place = (n * PIECES + _FIRST) * PIECES + _SECOND
        found.append((sums[cuts[_FIRST]] + between + behind) * _BASE + place.astype(np.uint64))
    return np.unique(np.concatenate(found)).view(np.int64)


def listed_under(text: str) -> np.ndarray:
    """Hashes under which other texts find this one."""
    short = [shortened(text)] if len(text) <= SHORT else []
    # Longer texts also look for those that are just short enough.
    long = [without_pieces(text, [(0, 0)])] if len(text) > SHORT - MOST_EDITS else []
    return np.concatenate(short + long)


def looked_up(text: str) -> np.ndarray:
    """Hashes under which this text finds others."""
    return shortened(text) if len(text) <= SHORT else without_pieces(text, _MOVES)


def _lists(texts: DataFrame, hashes, name: str) -> DataFrame:
    """(rest, `name`): the hashes of each text, and its number."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, sizes, first = [], [], 0
            for place, text in enumerate(batch["text"].to_pylist()):
                waiting.append(hashes(text))
                sizes.append(len(waiting[-1]))
                if sum(sizes) > ROWS or place == len(batch) - 1:
                    numbers = np.repeat(batch["id"].to_numpy()[first:place + 1], sizes)
                    yield pa.record_batch([pa.array(np.concatenate(waiting)), pa.array(numbers)], ["rest", name])
                    waiting, sizes, first = [], [], place + 1

    return texts.mapInArrow(listed, f"rest long, {name} long")


def near_pairs(texts: DataFrame) -> DataFrame:
    """(text_a, text_b, distance) for all pairs of distinct texts one or two edits apart, text_a the smaller.

    `texts` has one column, `text`. A text is listed some hundred times at most, however long it is.
    """
    distinct = texts.where(F.col("text").isNotNull()).distinct()
    numbered = cut_lineage(distinct.withColumn("id", F.monotonically_increasing_id()))
    # The lists are far larger than the texts that Spark judges them by, so they must not be broadcast.
    met = _lists(numbered, listed_under, "one").join(_lists(numbered, looked_up, "other").hint("merge"), "rest").where("one <> other")
    pairs = met.select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct()
    for side in ("one", "other"):
        pairs = pairs.join(numbered.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    distance = F.levenshtein("text_one", "text_other", MOST_EDITS)
    return pairs.select(F.least("text_one", "text_other").alias("text_a"), F.greatest("text_one", "text_other").alias("text_b"), distance.alias("distance")).where("distance > 0")
