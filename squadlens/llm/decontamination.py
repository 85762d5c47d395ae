"""Benchmark passages in documents: Wu-Manber search for many word sequences at once.

A test item gives a window for every ten consecutive words. The search looks at a document's
words in blocks of two. A table tells how far the next window's end can be at least, given
the block; usually the block is in no window and nine words are skipped. Where the table
says 0, a window may end: the block and the words before it select the windows of a bucket,
and these are compared with the document's bytes.

Several thousand stretches of a batch of texts are searched side by side, one look each a
step, so numpy does the work. A batch of texts is one row of words with marks between texts,
which no window holds.

The items are loaded in blocks of bounded size, and each block is searched for in all
documents. Only one block is ever held, however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens.llm.words import hash_spans, mix, text_slices, word_bounds
from squadlens.session import cut_lineage

WINDOW = 10
#: Bytes of test items that are searched for at once; an item is never divided.
BLOCK_BYTES = 8 << 20
#: Words that one of the stretches searched side by side has.
STRETCH = 64

_SPACE = np.ones(256, bool)
_SPACE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_END_OF_TEXT = np.uint64(0xD1B54A32D192ED03)


@dataclass
class Words:
    """The words of several texts as one row of hashes, each text followed by a mark."""

    data: np.ndarray
    offsets: np.ndarray

    def __post_init__(self) -> None:
        self.starts, self.ends, self.firsts = word_bounds(self.data, self.offsets, _SPACE)
        hashes = hash_spans(self.data, self.starts, self.ends)
        self.hashes = np.insert(hashes, self.firsts[1:], _END_OF_TEXT)
        #: Where each text's words begin in `hashes`, with an end mark.
        self.bounds = self.firsts + np.arange(len(self.firsts))

    def text(self, first: int, end: int, row: int) -> bytes:
        """These places of `hashes`, all in text `row`, as lower-case words with a blank after each."""
        return b"".join(_LOWER[self.data[self.starts[k]:self.ends[k]]].tobytes() + b" " for k in range(first - row, end - row))


def _blocks(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """A hash of the block that ends at each of these places: two words, or one where windows have only one."""
    return hashes[ends] if length == 1 else mix(hashes[ends - 1] * _FACTOR + hashes[ends])


def _runs(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` words up to each of these places."""
    total = np.zeros(len(ends), np.uint64)
    for back in range(length - 1, -1, -1):
        total = mix(total * _FACTOR + hashes[ends - back])
    return total


@dataclass
class Windows:
    """The search tables of all windows of one length."""

    length: int
    #: By the hash of a block: how many words further the next window's end is at least.
    shifts: np.ndarray
    #: The hash of each distinct window, ascending.
    keys: np.ndarray
    #: All items as lower-case words with a blank after each, and where in them each window lies.
    text: bytes
    spans: np.ndarray
    #: Items of window k: items[item_bounds[k]:item_bounds[k + 1]].
    items: np.ndarray
    item_bounds: np.ndarray

    def ends(self, hashes: np.ndarray) -> np.ndarray:
        """Places where the shift table allows a window's end, in ascending order."""
        if len(hashes) < self.length:
            return np.zeros(0, np.int64)
        first, size = self.length - 1, np.uint64(len(self.shifts) - 1)
        at = np.arange(first, len(hashes), STRETCH)
        stops, found = np.minimum(at + STRETCH, len(hashes)), []
        while len(at):
            shifts = self.shifts[_blocks(hashes, at, self.length) & size]
            found.append(at[shifts == 0])
            at = at + np.maximum(shifts, 1)
            left = at < stops
            at, stops = at[left], stops[left]
        return np.sort(np.concatenate(found))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(place of the last word, window) of every occurrence."""
        ends = self.ends(words.hashes)
        runs = _runs(words.hashes, ends, self.length)
        near = np.minimum(np.searchsorted(self.keys, runs), len(self.keys) - 1)
        hit = self.keys[near] == runs
        ends, near = ends[hit], near[hit]
        rows = np.searchsorted(words.bounds, ends, "right") - 1
        same = np.array([words.text(end + 1 - self.length, end + 1, row) == self.text[first:last]
                         for end, row, (first, last) in zip(ends.tolist(), rows.tolist(), self.spans[near].tolist())], bool)
        return ends[same], near[same]


def search_tables(texts: pa.Array, window: int = WINDOW) -> list[Windows]:
    """The windows of these items by length; an item is named by its place in `texts`."""
    whole, held = [], 0
    found: dict[int, list[tuple[np.ndarray, ...]]] = {}
    for first_row, _, data, offsets in text_slices(texts):
        words = Words(data, offsets)
        for row, (first, mark) in enumerate(zip(words.bounds[:-1].tolist(), (words.bounds[1:] - 1).tolist())):
            if mark > first:
                length = min(window, mark - first)
                whole.append(words.text(first, mark, row))
                sizes = (words.ends - words.starts)[first - row:mark - row] + 1
                edges = held + np.r_[0, np.cumsum(sizes)]
                held = int(edges[-1])
                ends = np.arange(first + length - 1, mark)
                blocks = np.stack([_blocks(words.hashes, ends - back, length) for back in range(max(length - 2, 0), -1, -1)], axis=1)
                found.setdefault(length, []).append((
                    _runs(words.hashes, ends, length), np.full(len(ends), first_row + row), np.stack([edges[:-length], edges[length:]], axis=1), blocks))
    text = b"".join(whole)
    return [_table(length, text, *map(np.concatenate, zip(*parts))) for length, parts in sorted(found.items())]


def _table(length: int, text: bytes, runs: np.ndarray, items: np.ndarray, spans: np.ndarray, blocks: np.ndarray) -> Windows:
    """`blocks` has a column for each block of a window, the last one at the window's end."""
    keys, first = np.unique(runs, return_index=True)
    pairs = np.unique(np.stack([np.searchsorted(keys, runs), items], axis=1), axis=0)
    nothing = blocks.shape[1]
    shifts = np.full(1 << max(16, (8 * len(keys)).bit_length()), nothing, np.uint8)
    for column in range(nothing):
        # Later columns overwrite earlier ones, as they allow less.
        shifts[blocks[:, column] & np.uint64(len(shifts) - 1)] = nothing - 1 - column
    return Windows(length, shifts, keys, text, spans[first], pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(keys) + 1)))


def _matches(tables: list[Windows], texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], set[int]]]:
    """For each text: its number of words, (first word, end) of its stretches inside windows, and the items found."""
    for _, _, data, offsets in text_slices(texts):
        words = Words(data, offsets)
        count = len(offsets) - 1
        edges, items = np.zeros(len(words.hashes) + 1, np.int64), [set() for _ in range(count)]
        for table in tables:
            ends, found = table.search(words)
            np.add.at(edges, ends + 1 - table.length, 1)
            np.add.at(edges, ends + 1, -1)
            rows = np.searchsorted(words.bounds, ends, "right") - 1
            for row, window in set(zip(rows.tolist(), found.tolist())):
                items[row].update(table.items[table.item_bounds[window]:table.item_bounds[window + 1]].tolist())
        inside = np.r_[False, np.cumsum(edges[:-1]) > 0, False]
        firsts, stops = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
        rows = np.searchsorted(firsts, words.bounds)
        for row, (first, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            here = slice(rows[row], rows[row + 1])
            yield int(end - first - 1), list(zip((firsts[here] - first).tolist(), (stops[here] - first).tolist())), items[row]


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """(texts, item ids as text) of all items, at most about BLOCK_BYTES of text at once."""
    texts, ids, held = [], [], 0
    for row in benchmark.toLocalIterator():
        texts.append(row["text"])
        ids.append(row["item_id"])
        held += len((row["text"] or "").encode())
        if held >= BLOCK_BYTES:
            yield pa.array(texts, pa.large_string()), ids
            texts, ids, held = [], [], 0
    if texts:
        yield pa.array(texts, pa.large_string()), ids


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of stretches of words."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, spans, items) for every row of `docs`.

    `spans` are the stretches (first word, end) inside occurrences of windows, `items` the ids
    of the items that the windows belong to, as sorted distinct text. Null texts have no
    words, and items without words are found nowhere. An item without an id counts for the
    spans but isn't listed. Rows that share an id, or have none, each have their own result.
    """
    spark = docs.sparkSession
    found = docs.select("doc_id", "text", F.lit(None).cast("long").alias("n_words"), F.expr("cast(array() as array<array<int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    blocks = _item_blocks(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"))
    block, following = next(blocks, (pa.array([], pa.string()), [])), next(blocks, None)
    while following:
        # Results are written before the next block, so that no task holds two.
        found = cut_lineage(_searched(found, *block, spark))
        block, following = following, next(blocks, None)
    return _searched(found, *block, spark, "doc_id", "n_words", "spans", "items")


def _searched(found: DataFrame, texts: pa.Array, ids: list[str | None], spark: SparkSession, *columns: str) -> DataFrame:
    """Add what a block of items gives to the results; with only these columns, or all."""
    kept = found.select(*columns or found.columns).schema
    known = spark.sparkContext.broadcast((search_tables(texts), ids))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, names = known.value
        for batch in batches:
            counts, spans, items = [], [], []
            for (n, new_spans, new_items), old_spans, old_items in zip(_matches(tables, batch["text"]), batch["spans"], batch["items"]):
                counts.append(n)
                spans.append(_joined([*map(tuple, old_spans.as_py()), *new_spans]) if len(old_spans) else new_spans)
                items.append(sorted({*old_items.as_py(), *(names[k] for k in new_items if names[k] is not None)}))
            out = {"doc_id": batch["doc_id"], "text": batch["text"], "n_words": pa.array(counts, pa.int64()),
                   "spans": pa.array(spans, pa.list_(pa.list_(pa.int32()))), "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.record_batch([out[name] for name in kept.names], kept.names)

    return found.mapInArrow(add, kept)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every row of `docs`."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    rows = find_passages(docs, benchmark).withColumn("n_hit", hit)
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
