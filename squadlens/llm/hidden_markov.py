"""A hidden Markov language model of words, trained on a whole corpus.

Each text is a sequence of words that closes with an end mark. Hidden states follow each
other by a table of transitions. Every word that training has more than once has its own
distribution over the states, drawn a little towards that of the words seen once which end
in the same letters. Words seen once or never have only the latter.

Texts are kept as blocks of many whole texts: the distinct words, and for each place which
of them stands there. Baum-Welch training starts from a small sample of windows. Then every
pass computes the expected counts on all training texts, in windows of WINDOW words, and adds
them up by word. A text's probability is that of the scaled forward recursion over all of it.

The expected counts are a table of packed rows, dealt into buckets by word. The most frequent
words are also held by every task; each block looks up its other words by a join with the
table. What is held changes the work, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.llm.words import hash_spans, mix, text_slices, word_bounds
from squadlens.session import cut_lineage

STATES = 12
PASSES = 2
WINDOW = 128
SAMPLE_WINDOWS = 2048
SAMPLE_PASSES = 25
#: About so many frequent words are held by every task; the others are looked up by a join.
HELD_WORDS = 1 << 19
CLASS_BITS = 13
UNSEEN = 0.1
#: A word's distribution over states counts so many more occurrences, dealt as in its class.
CLASS_WORDS = 2.0
#: Blocks give their expected counts in steps of so small a part of a word, which pack well.
STEPS = 1024
CHUNK_WORDS = 2_000_000
BUCKET_WORDS = 8_000_000

_END = np.uint64(1)
_HASH_BITS = np.uint64(64 - CLASS_BITS)
_SMALL = np.arange(256, dtype=np.uint64)
_SMALL[65:91] += np.uint64(32)
#: Rows of the table with these ids and no occurrences hold the moves from each state, and the starts.
_MOVES = np.arange(2, 4 + STATES, dtype=np.uint64)
_TABLE = "bucket int, words binary, n binary, states binary"


def word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words and end marks, and the index of each text's first (with an end mark).

    An id's top bits name the class of words with the same last three bytes.
    """
    starts, ends, firsts = word_bounds(data, offsets)
    ending = np.zeros(len(starts), np.uint64)
    for back in (1, 2, 3):
        inside = ends - back >= starts
        ending = ending * np.uint64(256) + np.where(inside, _SMALL[data[np.where(inside, ends - back, 0)]] if len(starts) else 0, 0).astype(np.uint64)
    ids = mix(ending) >> _HASH_BITS << _HASH_BITS | hash_spans(data, starts, ends) >> np.uint64(CLASS_BITS)
    return np.insert(ids, firsts[1:], _END), firsts + np.arange(len(firsts))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Word ids, first words and doc_ids of many whole texts at a time."""
    ids, firsts, docs, held = [], [np.zeros(1, np.int64)], [], 0
    for batch in batches:
        for first, end, data, offsets in text_slices(batch["text"]):
            some, starts = word_ids(data, offsets)
            ids.append(some)
            firsts.append(starts[1:] + held)
            docs.append(batch["doc_id"].slice(first, end - first))
            held += len(some)
            if held >= CHUNK_WORDS:
                yield np.concatenate(ids), np.concatenate(firsts), pa.concat_arrays(docs)
                ids, firsts, docs, held = [], [np.zeros(1, np.int64)], [], 0
    if docs:
        yield np.concatenate(ids), np.concatenate(firsts), pa.concat_arrays(docs)


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, all first bytes of its items before all second ones."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, and which of them stands at each place. Frequent ones come first, which packs well."""
    coded = pa.array(ids).dictionary_encode()
    words = coded.dictionary.to_numpy()
    order = np.lexsort((words, -np.bincount(coded.indices.to_numpy(), minlength=len(words))))
    rank = np.empty(len(words), np.int32)
    rank[order] = np.arange(len(words), dtype=np.int32)
    return words[order], rank[coded.indices.to_numpy()]


def cut_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of many whole texts: doc_ids, each text's first place, distinct words, and which stands where."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, firsts, doc_ids in _chunks(batches):
            words, places = distinct(ids)
            owners = pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids)
            packed = [pa.array([_pack(x)], pa.binary()) for x in (firsts, words, places)]
            yield pa.record_batch([pa.array([len(ids)]), owners, *packed], ["size", "doc_ids", "firsts", "words", "places"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "size long, doc_ids array<long>, firsts binary, words binary, places binary")
    return cut_lineage(rows.withColumn("block", F.monotonically_increasing_id()))


@dataclass
class Counts:
    """Words (sorted ids), how often each occurs, and how often in each state."""

    words: np.ndarray
    n: np.ndarray
    states: np.ndarray

    @classmethod
    def read(cls, rows: list[dict]) -> Counts:
        """From packed rows; what they have of the same word is added up."""
        words = np.concatenate([np.zeros(0, np.uint64), *(_unpack(r["words"], np.uint64) for r in rows)])
        n = np.concatenate([np.zeros(0, np.int64), *(_unpack(r["n"], np.int64) for r in rows)])
        states = np.concatenate([np.zeros((0, STATES), np.float32), *(_unpack(r["states"], np.float32).reshape(-1, STATES) for r in rows)])
        order = np.argsort(words, kind="stable")
        words = words[order]
        firsts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]][:len(words)])
        if len(firsts) == len(words):
            return cls(words, n[order], states[order])
        return cls(words[firsts], np.add.reduceat(n[order], firsts), np.add.reduceat(states[order].astype(float), firsts).astype(np.float32))

    def __reduce__(self) -> tuple:
        return Counts.read, ([dict(zip(("words", "n", "states"), (x[0].as_py() for x in self.packed())))],)

    def pick(self, chosen: np.ndarray) -> Counts:
        return Counts(self.words[chosen], self.n[chosen], self.states[chosen])

    def find(self, words: np.ndarray) -> np.ndarray:
        """The place of each word here, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def packed(self) -> list[pa.Array]:
        return [pa.array([_pack(x)], pa.binary()) for x in (self.words, self.n.astype(np.int64), self.states.astype(np.float32).ravel())]


def _buckets(words: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Which of the words belong to each bucket that has any."""
    of = (words & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
    order = np.argsort(of, kind="stable")
    bounds = np.searchsorted(of[order], np.arange(buckets + 1, dtype=np.uint64))
    return ((k, order[a:b]) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b)


NONE = Counts(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, STATES), np.float32))


def class_sums(counts: Counts) -> np.ndarray:
    """What `estimate` needs of the counts. These sums can be added up over parts of the words.

    For each class of endings: the states of words seen once, and the share of the corpus that
    follows the class. Then the share that follows words' own states, the states of all words,
    and the numbers of words and of distinct words.
    """
    real = counts.pick(counts.n > 0)
    classes, once = (real.words >> _HASH_BITS).astype(np.int64), real.n == 1
    sums = np.zeros(((1 << CLASS_BITS) + 3, STATES + 1))
    for k in range(STATES):
        sums[:-3, k] = np.bincount(classes[once], real.states[once, k], 1 << CLASS_BITS)
    share = (real.n + UNSEEN) / (real.n + CLASS_WORDS)
    sums[:-3, STATES] = np.bincount(classes, np.where(once, 1 + UNSEEN, CLASS_WORDS * share), 1 << CLASS_BITS)
    sums[-3, :STATES] = share[~once] @ real.states[~once]
    sums[-2, :STATES] = real.states.sum(0, dtype=float)
    sums[-1, :2] = real.n.sum(), len(real.n)
    return sums


@dataclass
class Model:
    """Start probabilities (of texts, and of windows within them), transitions, and the weights of some words.

    A word's weight in a state is its probability there over that in the whole corpus.
    The last row of weights is for places behind the end of a text.
    """

    starts: np.ndarray
    moves: np.ndarray
    weights: np.ndarray


@dataclass
class Estimate:
    """All of a model but the words that aren't held: their counts are looked up in the table."""

    starts: np.ndarray
    moves: np.ndarray
    classes: np.ndarray
    scale: np.ndarray
    n_words: int
    n_types: int
    held: Counts

    def model_of(self, words: np.ndarray, others: Counts) -> tuple[Model, np.ndarray]:
        """The model with the weights of these words, and how often training has each of them."""
        n, states = np.zeros(len(words), np.int64), np.zeros((len(words), STATES), np.float32)
        for known in (self.held, others):
            at = known.find(words)
            n[at >= 0], states[at >= 0] = known.n[at[at >= 0]], known.states[at[at >= 0]]
        weights = np.ones((len(words) + 1, STATES), np.float32)
        weights[:-1] = self.classes.astype(np.float32)[(words >> _HASH_BITS).astype(np.int64)]
        own = np.flatnonzero(n > 1)
        weights[own] = (states[own] + np.float32(CLASS_WORDS) * weights[own]) / (n[own, None] + CLASS_WORDS).astype(np.float32)
        weights[:-1] *= self.scale.astype(np.float32)
        return Model(self.starts, self.moves, weights), n


def estimate(sums: np.ndarray, moves: np.ndarray, held: Counts) -> Estimate:
    """The model for these sums of expected counts (see `class_sums`) and these moves and starts."""
    once, follows, (own, states, (n_words, n_types, *_)) = sums[:-3, :STATES], sums[:-3, STATES], sums[-3:, :STATES]
    usual = (states + 1) / (states + 1).sum()
    rare = (once.sum(0) + CLASS_WORDS * usual) / (once.sum() + CLASS_WORDS)
    classes = (once + CLASS_WORDS * rare) / (once.sum(1, keepdims=True) + CLASS_WORDS)
    # In each state, the probabilities of all words add up to 1.
    scale = (n_words + UNSEEN * (n_types + 1)) / (own + follows @ classes + UNSEEN * rare)
    moves = moves + 1.0
    moves /= moves.sum(1, keepdims=True)
    return Estimate(moves[STATES:], moves[:STATES], classes, scale, int(n_words), int(n_types), held)


def windows(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and length of the windows that texts are cut into, and whether they begin a text."""
    lengths = np.diff(firsts)
    pieces = -(-lengths // WINDOW)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(firsts[:-1], pieces) + WINDOW * within
    return starts, np.minimum(WINDOW, np.repeat(firsts[1:], pieces) - starts), within == 0


def window_places(places: np.ndarray, starts: np.ndarray, lengths: np.ndarray, behind: int) -> np.ndarray:
    """Which word stands where in windows, one window in each column; `behind` stands behind the end."""
    steps = np.arange(lengths.max())[:, None]
    return np.where(steps < lengths, places[np.minimum(starts + steps, len(places) - 1)], behind)


def expected_counts(model: Model, symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Expected counts by state: of each word, of moves from each state, and of starts.

    `symbols` has one window in each column, `begins` tells which of them begin a text.
    """
    n, weights = len(model.weights) - 1, model.weights[symbols]
    ahead = np.empty_like(weights)
    scale = np.empty(symbols.shape, np.float32)
    moves = model.moves.astype(np.float32)
    state = model.starts.astype(np.float32)[np.where(begins, 0, 1)]
    for t in range(len(symbols)):
        state = state * weights[t]
        scale[t] = state.sum(1)
        state /= scale[t][:, None]
        ahead[t] = state
        state = state @ moves
    counts = np.zeros((n + STATES + 2, STATES))
    behind = np.ones_like(state)
    for t in range(len(symbols) - 1, -1, -1):
        ahead[t], before = ahead[t] * behind, ahead[t - 1] if t else None
        if t:
            came = weights[t] * behind / scale[t][:, None]
            counts[n:n + STATES] += model.moves * (before.T @ (came * (symbols[t] < n)[:, None]))
            behind = came @ moves.T
    counts[n + STATES] = ahead[0][begins].sum(0)
    counts[n + STATES + 1] = ahead[0][~begins].sum(0)
    flat = symbols.ravel()
    for k in range(STATES):
        counts[:n, k] = np.bincount(flat, ahead[:, :, k].ravel(), n + 1)[:n]
    return counts


def _first_fit(blocks: DataFrame, n_words: int) -> Estimate:
    """Baum-Welch on at most SAMPLE_WINDOWS windows, drawn by a hash."""
    share = min(1.0, 2.0 * SAMPLE_WINDOWS * WINDOW / max(n_words, 1))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            firsts, owners = _unpack(row["firsts"], np.int64), np.array([i or 0 for i in row["doc_ids"]], np.int64).astype(np.uint64)
            starts, lengths, begins = windows(firsts)
            text = np.searchsorted(firsts, starts, "right") - 1
            order = mix(owners[text] * np.uint64(1 << 20) + (starts - firsts[text]).astype(np.uint64)) >> np.uint64(1)
            chosen = np.flatnonzero(order <= share * 2.0 ** 63)
            ids = _unpack(row["words"], np.uint64)[_unpack(row["places"], np.int32)]
            rows = [ids[a:a + n].tobytes() for a, n in zip(starts[chosen], lengths[chosen])]
            yield pa.record_batch([pa.array(order[chosen].astype(np.int64)), pa.array(begins[chosen]), pa.array(rows, pa.binary())], ["order", "begins", "ids"])

    rows = blocks.select("doc_ids", "firsts", "words", "places").mapInArrow(draw, "order long, begins boolean, ids binary").orderBy("order", "ids").limit(SAMPLE_WINDOWS).collect()
    parts = [np.frombuffer(r["ids"], np.uint64) for r in rows]
    words, places, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_inverse=True, return_counts=True)
    # The first states differ by chance, and mostly stay.
    states = np.random.default_rng(6).uniform(0.5, 1.5, (len(words), STATES))
    counts = Counts(words, n, states / states.sum(1, keepdims=True) * n[:, None])
    fitted = estimate(class_sums(counts), np.r_[99 * np.eye(STATES), np.zeros((2, STATES))], counts)
    if rows:
        lengths, begins = np.array([len(p) for p in parts]), np.array([r["begins"] for r in rows])
        drawn = window_places(places, np.cumsum(lengths) - lengths, lengths, len(words))
        for _ in range(SAMPLE_PASSES):
            expected = expected_counts(fitted.model_of(words, NONE)[0], drawn, begins)
            counts = Counts(words, n, expected[:len(words)])
            fitted = estimate(class_sums(counts), expected[len(words):], counts)
    return fitted


def _look_up(blocks: DataFrame, fitted, table: DataFrame | None, buckets: int) -> DataFrame:
    """The blocks with `others`: packed counts of their words that aren't held."""
    kind = "array<struct<words: binary, n: binary, states: binary>>"
    if table is None or fitted.value.n_types <= len(fitted.value.held.words):
        return blocks.withColumn("others", F.lit(None).cast(kind))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            words = _unpack(row["words"], np.uint64)
            words = words[fitted.value.held.find(words) < 0]
            for bucket, some in _buckets(words, buckets):
                yield pa.record_batch([pa.array([bucket], pa.int32()), pa.array([row["block"]]), pa.array([_pack(words[some])], pa.binary())], ["bucket", "block", "asked"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        counts, found = Counts.read(known.to_pylist()), []
        for row in asked.to_pylist():
            at = counts.find(_unpack(row["asked"], np.uint64))
            some = counts.pick(at[at >= 0])
            some.states[some.n == 1] = 0  # these follow their class
            found.append(pa.record_batch([pa.array([row["block"]]), *some.packed()], ["block", "words", "n", "states"]))
        return pa.Table.from_batches(found, pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("words", "n", "states"))]))

    asked = blocks.select("block", "words").mapInArrow(ask, "bucket int, block long, asked binary")
    answers = asked.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInArrow(answer, "block long, words binary, n binary, states binary")
    return blocks.join(answers.groupBy("block").agg(F.collect_list(F.struct("words", "n", "states")).alias("others")), "block", "left")


def _summarise(table: DataFrame, buckets: int) -> Estimate:
    """The model of a table of expected counts; its size is bounded by HELD_WORDS and the classes."""
    names = [f"sum_{k}" for k in range(STATES + 1)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            sums = class_sums(Counts.read([row]))
            used = np.flatnonzero(sums.any(1))
            yield pa.record_batch([pa.array(used), *(pa.array(sums[used, k]) for k in range(STATES + 1))], ["row", *names])

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            counts = Counts.read([row])
            # Words are dealt evenly, so each bucket gives its part of the most frequent ones.
            chosen = np.lexsort((counts.words, -counts.n))[:HELD_WORDS // buckets]
            some = counts.pick(np.sort(np.union1d(chosen, np.flatnonzero(counts.n == 0))))
            yield pa.record_batch([pa.array([row["bucket"]], pa.int32()), *some.packed()], ["bucket", "words", "n", "states"])

    added = table.mapInArrow(add, ", ".join(["row long", *(f"{n} double" for n in names)])).groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    sums = np.zeros(((1 << CLASS_BITS) + 3, STATES + 1))
    sums[added["row"].to_numpy()] = np.stack([added[n].to_numpy() for n in names], 1)
    held = Counts.read(table.mapInArrow(hold, _TABLE).toArrow().to_pylist())
    moves, at = np.zeros((len(_MOVES), STATES)), held.find(_MOVES)
    moves[at >= 0] = held.states[at[at >= 0]]
    return estimate(sums, moves, held.pick(held.n > 0))


def train(docs: DataFrame) -> tuple[Estimate, DataFrame, int]:
    """Fit the model to all of `docs` (doc_id, text): the model, its table of counts, and the table's number of buckets."""
    context, blocks = docs.sparkSession.sparkContext, cut_blocks(docs)
    n_words = blocks.agg(F.sum("size")).first()[0] or 0
    buckets = n_words // BUCKET_WORDS + 1
    fitted, table = _first_fit(blocks, n_words), None

    def add(rows: pa.Table) -> pa.Table:
        return pa.table([rows["bucket"].slice(0, 1), *Counts.read(rows.to_pylist()).packed()], ["bucket", "words", "n", "states"])

    for _ in range(PASSES):
        shared = context.broadcast(fitted)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for row in (r for batch in batches for r in batch.to_pylist()):
                words, places = _unpack(row["words"], np.uint64), _unpack(row["places"], np.int32)
                model, _ = shared.value.model_of(words, Counts.read(row["others"] or []))
                starts, lengths, begins = windows(_unpack(row["firsts"], np.int64))
                order = np.argsort(-lengths, kind="stable")
                expected = np.zeros((len(words) + len(_MOVES), STATES))
                for some in np.array_split(order, len(order) // 2048 + 1):
                    if len(some):
                        expected += expected_counts(model, window_places(places, starts[some], lengths[some], len(words)), begins[some])
                n = np.r_[np.bincount(places, minlength=len(words)), np.zeros(len(_MOVES), np.int64)]
                counts = Counts(np.r_[words, _MOVES], n, np.round(expected * STEPS) / STEPS)
                for bucket, some in _buckets(counts.words, buckets):
                    yield pa.record_batch([pa.array([bucket], pa.int32()), *counts.pick(some).packed()], ["bucket", "words", "n", "states"])

        known = _look_up(blocks.select("block", "firsts", "words", "places"), shared, table, buckets)
        table = cut_lineage(known.mapInArrow(expect, _TABLE).groupBy("bucket").applyInArrow(add, _TABLE))
        fitted = _summarise(table, buckets)
        shared.destroy()  # the table is checkpointed, so nothing reads this again
    return fitted, table, buckets


def log_likelihoods(model: Model, symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each text's log10 likelihood ratio to words drawn independently, by the scaled forward recursion."""
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    begin, left = firsts[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    state = np.tile(model.starts[0], (len(order), 1))
    total = np.zeros(len(order))
    for t, n in enumerate(left):  # n texts are longer than t
        state = state[:n] * model.weights[symbols[begin[:n] + t]]
        scale = state.sum(1)
        total[:n] += np.log10(scale)
        state = (state / scale[:, None]) @ model.moves
    found = np.empty(len(order))
    found[order] = total
    return found


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score `docs` by a model of the texts of `training`; both have doc_id and text.

    Returns for every row: doc_id, n_tokens (words and the end mark), n_known (those that
    training has), train_tokens, base_score (log10 probability if all words were drawn
    independently) and score (the model's log10 probability). Null text counts as empty.
    """
    fitted, table, buckets = train(training)
    shared = docs.sparkSession.sparkContext.broadcast(fitted)
    base = float(np.log10(fitted.n_words + UNSEEN * (fitted.n_types + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            words, places, firsts = _unpack(row["words"], np.uint64), _unpack(row["places"], np.int32), _unpack(row["firsts"], np.int64)
            model, n = shared.value.model_of(words, Counts.read(row["others"] or []))
            alone = np.add.reduceat((np.log10(n + UNSEEN) - base)[places], firsts[:-1])
            known = np.add.reduceat((n > 0).astype(np.int64)[places], firsts[:-1])
            yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(firsts)), pa.array(known), pa.array(np.full(len(known), shared.value.n_words)),
                                   pa.array(alone), pa.array(alone + log_likelihoods(model, places, firsts))],
                                  ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _look_up(cut_blocks(docs), shared, table, buckets).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
