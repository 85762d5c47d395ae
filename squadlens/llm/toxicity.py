"""Toxic passages: maximum-scoring segments over token log-odds.

A word's evidence is the log-odds of finding it in toxic rather than in other documents,
drawn towards its overall frequency by a Dirichlet prior, less its standard error. Word
beginnings of four to six bytes are weighed like words, which covers inflected forms;
the strongest of a word's forms counts. Words without clear evidence cost a little.
One scan then finds every maximal segment whose sum no shorter or longer one beats.

How large such sums become by chance follows an extreme-value law. Its scale and rate are
fitted on non-toxic documents that the evidence wasn't counted on. By it, each segment has
a significance. A document's significant segments count together: several weaker passages
can weigh as much as a strong one. A logistic curve turns the result into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.llm.calibration import logistic_curve, probability
from squadlens.llm.words import hash_spans, text_slices, word_bounds

TRAINING_DOCUMENTS = 12_000
BEGINNINGS = (4, 5, 6)
PRIOR_DOCUMENTS = 3
ERRORS = 3
LEAST_EVIDENCE = 1.0
COST = 0.3
COUNTED_TENTHS = 7
#: Minus the logarithm of how many segments so strong an ordinary text of that length has, from which on one is significant.
SIGNIFICANT = 3.0
_SCREEN = np.uint64((1 << 20) - 1)


def forms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word's forms (one row per kind of form), and each text's first word."""
    starts, ends, firsts = word_bounds(data, offsets)
    all_ends = np.concatenate([ends, *(np.minimum(starts + k, ends) for k in BEGINNINGS)])
    hashes = hash_spans(data, np.tile(starts, 1 + len(BEGINNINGS)), all_ends).reshape(1 + len(BEGINNINGS), -1)
    return hashes + np.arange(1 + len(BEGINNINGS), dtype=np.uint64)[:, None], firsts


def maximal_segments(places: np.ndarray, values: np.ndarray, cost: float = COST) -> list[tuple[int, int, float]]:
    """(first, last, sum) of all maximal-scoring segments in one scan.

    `places` are the positions with positive `values`; all others score -cost. Each
    candidate keeps the running total before and after it; a new one swallows earlier
    candidates for as long as that raises its sum.
    """
    found: list[tuple[int, int, float, float]] = []
    total, behind = 0.0, -1
    for place, value in zip(places.tolist(), values.tolist()):
        before = total - cost * (place - behind - 1)
        total, behind = before + value, place
        first, left, right = place, before, total
        k = len(found) - 1
        while k >= 0:
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= right:
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
            k -= 1
        found.append((first, place, left, right))
    return [(first, last, right - left) for first, last, left, right in found]


@dataclass
class Model:
    """Evidence by form hash (sorted), the extreme-value law, and the logistic curve."""

    hashes: np.ndarray
    values: np.ndarray
    scale: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    middle: float = 0.0

    def __post_init__(self) -> None:
        self.screen = np.zeros(int(_SCREEN) + 1, bool)
        self.screen[self.hashes & _SCREEN] = True

    def evidence(self, kinds: np.ndarray) -> np.ndarray:
        """The strongest evidence among each word's forms, or 0."""
        best = np.zeros(kinds.shape[1])
        for hashes in kinds if len(self.hashes) else ():
            maybe = np.flatnonzero(self.screen[hashes & _SCREEN])
            at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            best[maybe] = np.maximum(best[maybe], np.where(self.hashes[at] == hashes[maybe], self.values[at], 0))
        return best

    def passages(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Each text's number of words, and its maximal segments as (first word, last word, sum)."""
        for _, _, data, offsets in text_slices(texts):
            kinds, firsts = forms(data, offsets)
            best = self.evidence(kinds)
            hits = np.flatnonzero(best)
            bounds = np.searchsorted(hits, firsts)
            for first, end, lo, hi in zip(firsts[:-1], firsts[1:], bounds[:-1], bounds[1:]):
                yield int(end - first), maximal_segments(hits[lo:hi] - first, best[hits[lo:hi]])

    def strength(self, words: int, evidence: float) -> float:
        """Minus the logarithm of how many segments with this sum ordinary text of this length has."""
        return self.scale * evidence - math.log(max(words, 1) * self.rate)

    def significance(self, words: int, segments: list[tuple[int, int, float]]) -> float:
        """Minus the logarithm of the chance that ordinary text of this length has segments like these.

        The best one counts alone, or the r best together if that is less likely by chance. For
        large sums t of r strengths, the chance is exp(-t) t^(r-1) / (r! (r-1)!); each further
        segment halves what is left of the claim, as r is chosen afterwards.
        """
        if not segments:
            return 0.0
        strengths = sorted((self.strength(words, s) for _, _, s in segments), reverse=True)
        best, total = chance_of_one(strengths[0]), strengths[0]
        for r, more in enumerate(strengths[1:], 2):
            if more < SIGNIFICANT:
                break
            total += more
            best = max(best, total - (r - 1) * math.log(2 * total) + math.lgamma(r + 1) + math.lgamma(r))
        return best

    def score(self, words: int, segments: list[tuple[int, int, float]]) -> float:
        return probability(self.significance(words, segments), self.slope, self.middle)


def chance_of_one(strength: float) -> float:
    """Minus the logarithm of the chance of one or more segments, given that exp(-strength) are expected."""
    expected = math.exp(-strength)
    return -math.log(-math.expm1(-expected)) if expected > 1e-12 else strength


def log_odds(toxic: np.ndarray, other: np.ndarray, n_toxic: float, n_other: float) -> np.ndarray:
    """Log-odds of forms found in so many documents of each kind, less ERRORS standard errors.

    The prior adds PRIOR_DOCUMENTS to each form's counts, dealt as documents in general are.
    """
    n = n_toxic + n_other
    a, b = toxic + PRIOR_DOCUMENTS * n_toxic / n, other + PRIOR_DOCUMENTS * n_other / n
    return np.log(a / b) - np.log(n_toxic / n_other) - ERRORS * np.sqrt(1 / a + 1 / b)


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from at most `sample` documents of `labels` (doc_id, label: 1 is toxic), drawn by a hash of their ids."""
    drawn = labels.where("doc_id is not null and label in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id", F.lit(8)), "doc_id").limit(sample)
    # The ids of a sample of this size always fit into memory.
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(drawn), "doc_id").select(
        "label", "text", (F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(10)) < COUNTED_TENTHS).alias("counted"))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, row = batch["label"].to_numpy(), 0
            for _, _, data, offsets in text_slices(batch["text"]):
                kinds, firsts = forms(data, offsets)
                found = [np.unique(kinds[:, a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
                sides = np.repeat(labels[row:row + len(found)], [len(x) for x in found])
                row += len(found)
                yield pa.record_batch([pa.array(np.concatenate(found).astype(np.int64)), pa.array(sides)], ["form", "label"])

    totals = {r["label"]: r["n"] for r in chosen.where("counted").groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_other = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_other:
        return Model(np.zeros(0, np.uint64), np.zeros(0), middle=math.inf if not n_toxic else -math.inf)
    counted = chosen.where("counted").select("label", "text").mapInArrow(present, "form long, label int").groupBy("form").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    # Only forms that are several times as frequent in toxic documents can have clear evidence.
    often = counted.where((F.col("toxic") >= 2) & (F.col("toxic") * n_other > 2 * F.col("other") * n_toxic)).toPandas()
    values = log_odds(often["toxic"].to_numpy(float), often["other"].to_numpy(float), n_toxic, n_other)
    strong = values > LEAST_EVIDENCE
    hashes, values = often["form"].to_numpy(np.int64).astype(np.uint64)[strong], values[strong]
    order = np.argsort(hashes)
    model = Model(hashes[order], values[order])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found = zip(*model.passages(batch["text"])) if len(batch) else ((), ())
            sums = pa.array([[s for _, _, s in x] for x in found], pa.list_(pa.float64()))
            yield pa.record_batch([batch["label"], pa.array(words, pa.int64()), sums], ["label", "words", "sums"])

    seen = chosen.where("not counted").select("label", "text").mapInArrow(segments, "label int, words long, sums array<double>").collect()
    ordinary = [r for r in seen if r["label"] == 0]
    chance = [s for r in ordinary for s in r["sums"]]
    # The sums of chance segments decay exponentially; the median tells how fast.
    model.scale = math.log(2) / max(float(np.median([*chance, 0.5])), 0.1)
    model.rate = (len(chance) + 1) / (sum(r["words"] for r in ordinary) + 1)
    strengths = np.array([model.significance(r["words"], [(0, 0, s) for s in r["sums"]]) for r in seen])
    model.slope, model.middle = logistic_curve(strengths, np.array([r["label"] for r in seen]))
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, passages): how likely each document is toxic, and where.

    A passage has its first and last word, counted from 0, its sum of evidence, and its
    significance: minus the logarithm of the chance that ordinary text of the document's
    length has one like it. Null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("evidence", pa.float64()), ("significance", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.passages(batch["text"]))
            scores = pa.array([shared.value.score(*x) for x in found], pa.float64())
            rows = [[{"first_word": a, "last_word": b, "evidence": s, "significance": chance_of_one(shared.value.strength(n, s))} for a, b, s in x] for n, x in found]
            yield pa.record_batch([batch["doc_id"], scores, pa.array(rows, pa.list_(passage))], ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, passages array<struct<first_word: long, last_word: long, evidence: double, significance: double>>")
