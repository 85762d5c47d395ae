"""A quality classifier: naive Bayes features under a linear support vector machine.

What marks a poor text is its form rather than its vocabulary: shouting, stray symbols,
the same word again and again, tables without sentences. So the n-grams are taken from
the shape of the text. Bytes are reduced to classes (small letter, capital, digit, line
end, or the sign itself), and runs of four and of eight classes are looked up. Words
count by themselves, and by whether they repeat an earlier neighbour. An n-gram is
present in a text or it isn't; it counts by the logarithm of the ratio of its
frequencies in good and in poor texts. On these scaled indicators, a linear model with
hinge loss is fitted by dual coordinate descent, and its margins become probabilities by
a logistic fit on documents that it was not trained on.

Training takes a bounded sample of the labelled documents; scoring takes whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.llm.calibration import logistic_curve, probability
from squadlens.llm.words import hash_spans, mix, text_slices, word_bounds
from squadlens.session import cut_lineage

BITS = 18
TRAINING_DOCUMENTS = 12_000
#: Features of the training documents are held in memory up to this many bytes; very long texts fill it sooner.
TRAINING_BYTES = 256 << 20
RUNS = (4, 8)
PASSES = 12
PENALTY = 0.01

_CLASS = np.arange(256, dtype=np.uint64)
_CLASS[97:123] = _CLASS[128:] = 97
_CLASS[65:91] = 65
_CLASS[48:58] = 48


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features present in each text, as sorted numbers below 2 ** BITS."""
    drop = np.uint64(64 - BITS)
    for _, _, data, offsets in text_slices(texts):
        shape = _CLASS[data]
        grams, sums, reach = [], shape.copy(), 1
        for run in RUNS:
            while reach < run:  # the hash of a run from those of its halves
                sums[:-reach] = sums[:-reach] * np.uint64(0x100000001B3) + mix(sums[reach:])
                reach *= 2
            grams.append((mix(sums + np.uint64(run)) >> drop).astype(np.int32))
        starts, ends, firsts = word_bounds(data, offsets)
        words = hash_spans(data, starts, ends)
        again = np.zeros(len(words), np.uint64)
        for back in (1, 2, 3):
            again[back:] |= (words[back:] == words[:-back]).astype(np.uint64) << np.uint64(back)
        repeats = again.copy()
        for k in range(1, 4):
            repeats[k:] = repeats[k:] * np.uint64(16) + again[:-k]
        own = (words >> drop).astype(np.int32)
        repeats = (mix(repeats + np.uint64(99)) >> drop).astype(np.int32)
        seen = np.zeros(1 << BITS, bool)
        for start, end, first, last in zip(offsets[:-1], offsets[1:], firsts[:-1], firsts[1:]):
            for run, gram in zip(RUNS, grams):
                seen[gram[start:max(end - run + 1, start)]] = True
            seen[own[first:last]] = True
            seen[repeats[first + 3:last]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield found


@dataclass
class Model:
    """Weights of the features and the logistic curve over their sum."""

    weights: np.ndarray
    slope: float
    middle: float

    def score(self, found: np.ndarray) -> float:
        margin = float(self.weights[found].sum()) / max(len(found), 1) ** 0.5
        return probability(margin, self.slope, self.middle)


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit on the features and labels (0 or 1) of documents in random order; a fifth sets the curve."""
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        return Model(np.zeros(1 << BITS, np.float32), 1.0, 0.0 if not len(labels) else -30.0 * (2 * int(labels[0]) - 1))
    counts = [np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == side] or [np.zeros(0, int)]), minlength=1 << BITS) + 1.0 for side in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    split = len(rows) - len(rows) // 5 if len(rows) >= 50 else len(rows)
    weights = _descend([r for r in rows[:split]], 2 * labels[:split] - 1, ratio) * ratio
    held = slice(split, None) if split < len(rows) and len(set(labels[split:].tolist())) == 2 else slice(None)
    margins = np.array([weights[r].sum() / max(len(r), 1) ** 0.5 for r in rows[held]])
    return Model(weights.astype(np.float32), *logistic_curve(margins, labels[held]))


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Dual coordinate descent for the hinge loss; classes weigh the same in total."""
    weights, duals = np.zeros(len(ratio)), np.zeros(len(rows))
    scaled = [ratio[r] / max(len(r), 1) ** 0.5 for r in rows]
    norms = np.array([x @ x for x in scaled])
    limits = np.where(signs > 0, len(signs) / max((signs > 0).sum(), 1), len(signs) / max((signs < 0).sum(), 1)) * PENALTY / 2
    rng = np.random.default_rng(0)
    for _ in range(PASSES):
        for k in rng.permutation(len(rows)):
            if norms[k]:
                slope = signs[k] * (weights[rows[k]] @ scaled[k]) - 1
                dual = min(max(duals[k] - slope / norms[k], 0.0), limits[k])
                weights[rows[k]] += (dual - duals[k]) * signs[k] * scaled[k]
                duals[k] = dual
    return weights


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS, most_bytes: int = TRAINING_BYTES) -> Model:
    """Learn from at most `sample` documents of `labels` (doc_id, label), drawn by a hash of their ids.

    Drawing stops earlier when the documents' features take `most_bytes`. Rows without an id,
    or with a label other than 0 and 1, are left out. Of rows that share an id, the one with
    the largest text counts.
    """
    order = F.xxhash64("doc_id", F.lit(7))
    drawn = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label").orderBy(order, "doc_id").limit(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([x.astype(np.int32).tobytes() for x in indicators(batch["text"])], pa.binary())
            yield pa.record_batch([batch["doc_id"], batch["label"], found], ["doc_id", "label", "found"])

    # The ids of a sample of this size always fit into memory.
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(drawn.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))), "doc_id")
    single = chosen.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    described = cut_lineage(single.mapInArrow(describe, "doc_id long, label int, found binary")).withColumn("place", order)
    room, last = most_bytes, None
    for place, size in sorted(map(tuple, described.select("place", F.octet_length("found")).collect())):
        room -= size
        if room < 0 and last is not None:
            break
        last = place
    rows = described.where(F.col("place") <= F.lit(last)).drop("place").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["found"]))
    rng = np.random.default_rng(1)
    rows = [rows[k] for k in rng.permutation(len(rows))]
    return fit([np.frombuffer(r["found"], np.int32) for r in rows], np.array([r["label"] for r in rows], int))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score): how likely each document is a good one. Null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(x) for x in indicators(batch["text"])], pa.float64())
            yield pa.record_batch([batch["doc_id"], scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def drop_poor(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """`docs` without the documents that score below `least`; all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(x) >= least for x in indicators(batch["text"])], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
