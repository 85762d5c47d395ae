"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of
0.75 or more. Texts with equal sets form a class, and only classes are compared.

The join filters by prefixes. If two sets are this similar, then under any fixed order of
all shingles the first quarter of one shares a shingle with the first quarter of the
other, and the places of those shared bound their overlap. The order puts shingles last
that many documents hold, as a count sketch of the whole corpus tells, so a widespread
passage brings few candidates. Each set also has bitmaps of parities: sets whose bitmaps
differ in many bits differ in at least as many shingles. A short one goes with each shingle
of a prefix. One that grows with the set rules out pairs of long texts, so that whole sets
move only for pairs that are similar or nearly so.

Large groups of near copies would give all their pairs. They are linked to a few leaders
first, among sets with a common smallest hash; after that, only pairs that would connect
two components are looked at, which leaves out no link that matters to the components.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlens.llm.bitmaps import bitmap, holds
from squadlens.llm.words import mix, text_slices, word_hashes
from squadlens.operators.graph import connected_components
from squadlens.session import cut_lineage, scratch_folder

WORDS = 5
PERCENT = 75
SKETCH_BITS = 20
SKETCH_PARTS = 16
#: Each set is compared with up to LEADERS others at each of its KEYS smallest hashes.
KEYS = 3
LEADERS = 12
PARITY_WORDS = 8
FILTER_BITS = 24
#: Up to so many classes with the same prefix shingle are compared with each other directly.
FEW_CLASSES = 32

_PLACES = np.random.default_rng(4).integers(1, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = np.random.default_rng(5).integers(1, 1 << 63, 1 + KEYS, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty without words."""
    for _, _, data, offsets in text_slices(texts):
        words, firsts = word_hashes(data, offsets)
        count = max(len(words) - WORDS + 1, 0)
        runs = np.full(count, WORDS, np.uint64)
        for place, factor in enumerate(_PLACES):
            runs += words[place:place + count] * factor
        runs = mix(runs)
        for first, end in zip(firsts[:-1], firsts[1:]):
            if end - first >= WORDS:
                yield np.unique(runs[first:end - WORDS + 1])
            elif end > first:
                whole = np.uint64(end - first) + (words[first:end] * _PLACES[:end - first]).sum(dtype=np.uint64)
                yield mix(np.array([whole]))
            else:
                yield np.zeros(0, np.uint64)


def _class_of(shingles: np.ndarray) -> int:
    """A 63-bit name of a set of shingles."""
    total = mix(shingles ^ _ORDERS[0]).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0] >> np.uint64(1))


def _cells(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle's cell in the count sketch, and the sign it counts with."""
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), np.where(shingles & np.uint64(1), 1, -1)


def prefix(shingles: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """The first shingles of a set in the common order: as many as a similar set can't all lack.

    Order keys are returned. Their top bits are the frequency class by the sketch. Classes are
    also told apart within the sketch's noise: most of a text's own shingles have some luck to
    come before one that is held a little more often than the noise.
    """
    cells, signs = _cells(shingles)
    classes = np.clip(np.floor(sketch[cells] * signs) + 12, 0, 63).astype(np.uint64)
    keys = classes << np.uint64(58) | mix(shingles ^ _ORDERS[0]) >> np.uint64(6)
    keys.sort()
    return keys[:prefix_size(len(shingles))]


def prefix_size(n: int) -> int:
    return n - -(-PERCENT * n // 100) + 1


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's class and number of shingles, then this task's part of the sketch."""
    names = ["doc_id", "n_shingles", "class", "part", "counts"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    counts = np.zeros(1 << SKETCH_BITS)
    for batch in batches:
        sizes, classes, waiting, held = [], [], [], 0
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            classes.append(_class_of(shingles) if len(shingles) else None)
            waiting.append(shingles)
            held += len(shingles)
            if held > 500_000:
                cells, signs = _cells(np.concatenate(waiting))
                counts += np.bincount(cells, signs, 1 << SKETCH_BITS)
                waiting, held = [], 0
        if held:
            cells, signs = _cells(np.concatenate(waiting))
            counts += np.bincount(cells, signs, 1 << SKETCH_BITS)
        n = len(batch)
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, kinds[1]), pa.array(classes, kinds[2]), pa.nulls(n, kinds[3]), pa.nulls(n, kinds[4])], names)
    parts = [zlib.compress(part.astype(np.int32).tobytes(), 1) for part in np.split(counts, SKETCH_PARTS)]
    none = pa.nulls(SKETCH_PARTS, pa.int64())
    yield pa.record_batch([none, none, none, pa.array(range(SKETCH_PARTS), kinds[3]), pa.array(parts, kinds[4])], names)


def _add_parts(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(zlib.decompress(x), np.int32).astype(np.int64) for x in parts["counts"])
    return pd.DataFrame({"part": parts["part"].iloc[:1], "counts": [total.tobytes()]})


def _sketch(parts: DataFrame) -> np.ndarray:
    """The count sketch on a scale that is even within its noise and logarithmic beyond.

    It has a fixed number of cells, whatever the corpus. Tasks' sketches are added up in two steps.
    """
    added = parts.withColumn("_some", F.pmod(F.spark_partition_id(), F.lit(32))).groupBy("part", "_some").applyInPandas(
        lambda x: _add_parts(x).assign(counts=lambda y: [zlib.compress(np.frombuffer(c, np.int64).astype(np.int32).tobytes(), 1) for c in y["counts"]]),
        "part int, counts binary")
    rows = added.groupBy("part").applyInPandas(_add_parts, "part int, counts binary").collect()
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)]) if rows else np.zeros(1 << SKETCH_BITS)
    noise = max(1.0, 1.5 * np.median(np.abs(counts)))
    return (4 * np.arcsinh(counts / noise)).astype(np.float32)


def _matched(n: Column, m: Column) -> Column:
    """How many shingles sets of n and m must share to be linked."""
    return F.ceil((n + m) * PERCENT / (100 + PERCENT) - 1e-6)


def _written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder, which takes less space than a checkpoint."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _likely(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The rows whose `column` is among these values, and a few others, found without a shuffle."""
    cell = F.shiftrightunsigned(F.xxhash64(column), 64 - FILTER_BITS)
    wanted = cut_lineage(bitmap(values.select(cell.alias("cell")), FILTER_BITS))
    return rows.withColumn("_wanted", wanted.scalar()).where(holds(F.col("_wanted"), cell)).drop("_wanted")


def _of_both(pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Add the columns of both classes of each pair."""
    for side in ("src", "dst"):
        pairs = pairs.join(columns.select(*[F.col(c).alias(side if c == "class" else f"{side}_{c}") for c in columns.columns]), side)
    return pairs


def _parities(shingles: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """So many numbers whose bits tell whether an odd number of shingles falls on them."""
    bits = np.bincount((mix(shingles) % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def long_parities(shingles: np.ndarray) -> np.ndarray:
    """Parities with four to eight bits for each shingle; a power of two of numbers."""
    return _parities(shingles, max(PARITY_WORDS, 1 << (len(shingles) // 16).bit_length()))


def _most_differing(n: Column, m: Column) -> Column:
    """In how many shingles linked sets of n and m can differ: a quarter of their union."""
    return n + m - 2 * _matched(n, m)


def may_be_linked(n: Column, a: Column, m: Column, b: Column) -> Column:
    """Whether sets of n and m shingles can be linked, by their long parities.

    Sets that can be linked are of similar size, so one list is at most twice as long as the
    other. Its halves then add up to the parities of the shorter length.
    """
    def as_short_as(x: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(F.size(x) > half, F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), Column.bitwiseXOR)).otherwise(x)

    differ = F.zip_with(as_short_as(a, b), as_short_as(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differ, F.lit(0), lambda total, x: total + x) <= _most_differing(n, m)


def _whole_sets(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """(class, shingles, keys, parities, long_parities) of the chosen classes, each read from the text of one doc_id."""
    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = {name: x for x in shingle_sets(batch["text"]) if len(x) and (name := _class_of(x)) not in seen}
            seen.update(found)
            keys = [np.array([mix(x ^ order).min() for order in _ORDERS[1:]]).view(np.int64) for x in found.values()]
            lists = [[x.view(np.int64) for x in found.values()], keys, [_parities(x) for x in found.values()], [long_parities(x) for x in found.values()]]
            yield pa.record_batch([pa.array(found, pa.int64()), *[pa.array(x, pa.list_(pa.int64())) for x in lists]], ["class", "shingles", "keys", "parities", "long_parities"])

    doc_ids = cut_lineage(chosen.select("doc_id").distinct())
    # Rows that share an id come to one task, which keeps each set once.
    texts = _likely(rows, "doc_id", doc_ids).repartition("doc_id").join(doc_ids, "doc_id").select("text")
    return cut_lineage(texts.mapInArrow(whole_sets, "class long, shingles array<long>, keys array<long>, parities array<long>, long_parities array<long>"))


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets are linked."""
    if min(len(a), len(b)) * 100 < max(len(a), len(b)) * PERCENT:
        return False
    common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return common * 100 >= (len(a) + len(b) - common) * PERCENT


def _to_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of sets to leaders with the same key, from rows in the order of keys.

    A set that is linked to no leader becomes one, as long as there are few.
    """
    current, leaders = None, []
    for batch in batches:
        links = []
        values, ends = batch["shingles"].flatten().to_numpy().view(np.uint64), np.cumsum(batch["shingles"].value_lengths().to_numpy())
        for key, name, first, end in zip(batch["key"].to_pylist(), batch["class"].to_pylist(), np.r_[0, ends[:-1]], ends):
            if key != current:
                current, leaders = key, []
            shingles = values[first:end]
            near = [(leader, name) for leader, other in leaders if leader != name and _similar(other, shingles)]
            links += near
            if not near and len(leaders) < LEADERS:
                leaders.append((name, shingles.copy()))
        yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["src", "dst"])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(src, dst) of those pairs whose whole sets are linked."""
    sized = _of_both(pairs.select("src", "dst"), sets.select("class", F.size("shingles").alias("n"), F.col("long_parities").alias("bits")))
    likely = cut_lineage(sized.where(may_be_linked(*map(F.col, ("src_n", "src_bits", "dst_n", "dst_bits")))).select("src", "dst"))
    needed = _likely(sets.select("class", "shingles"), "class", likely.select(F.explode(F.array("src", "dst")).alias("class")))
    whole = _of_both(likely, needed)
    n, m, common = F.size("src_shingles"), F.size("dst_shingles"), F.size(F.array_intersect("src_shingles", "dst_shingles"))
    return whole.where(common * 100 >= (n + m - common) * PERCENT).select("src", "dst").distinct()


def _near_pairs(members: DataFrame, *kept: str) -> DataFrame:
    """(src, dst, _n, _m, _times, _left): pairs of classes that can be linked as far as one prefix shingle tells.

    No shingle before the first common one is common, so what follows it in both sets must
    be enough for a link. `_times` counts the common prefix shingles of which this holds, and
    `_left` is how many can follow the last of them.
    """
    left, right = (members.select("token", F.col("class").alias(name), F.col("n").alias(n), (F.col("n") - F.col("place")).alias(f"{n}_left"),
                                  *[F.col(c).alias(f"{name}_{c}") for c in kept]) for name, n in (("src", "_n"), ("dst", "_m")))
    follow = F.least("_n_left", "_m_left")
    near = (F.col("src") < F.col("dst")) & (F.least("_n", "_m") * 100 >= F.greatest("_n", "_m") * PERCENT) & (follow >= _matched(F.col("_n"), F.col("_m")))
    if "component" in kept:
        near &= F.col("src_component") != F.col("dst_component")
    if "parities" in kept:
        differ = reduce(Column.__add__, [F.bit_count(F.col("src_parities")[k].bitwiseXOR(F.col("dst_parities")[k])) for k in range(PARITY_WORDS)])
        near &= differ <= _most_differing(F.col("_n"), F.col("_m"))
    return left.join(right, (left["token"] == right["token"]) & near).groupBy("src", "dst").agg(
        F.first("_n").alias("_n"), F.first("_m").alias("_m"), F.count(F.lit(1)).alias("_times"), (F.min(follow) - 1).alias("_left"))


def _enough() -> Column:
    """Whether a pair of `_near_pairs` can have enough common shingles, by all that its prefixes share."""
    return F.col("_times") + F.col("_left") >= _matched(F.col("_n"), F.col("_m"))


def _with_prospects(shared: DataFrame) -> DataFrame:
    """The classes that can have a link at all.

    Pairs are looked at over the shingles of few classes. A class that has a shingle of many
    is kept, so the pairs looked at share no other shingles of their prefixes.
    """
    wide = shared.where(F.col("holders") > FEW_CLASSES).select("class")
    pairs = _near_pairs(shared.where(F.col("holders") <= FEW_CLASSES)).where(_enough()).select(F.explode(F.array("src", "dst")).alias("class"))
    return pairs.unionByName(wide).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, class, component_id) for every row.

    `component_id` is the smallest doc_id that links lead to. Texts without words, and
    rows without a doc_id, are linked with nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = cut_lineage(rows.mapInArrow(_describe, "doc_id long, n_shingles long, class long, part int, counts binary"))
    sizes = described.where("part is null").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("class")).alias("class"))
    sketch = spark.sparkContext.broadcast(_sketch(described.where("part is not null").select("part", "counts")))
    classes = sizes.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"))

    def first_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            tokens, owners, counts, places = [], [], [], []
            for shingles in shingle_sets(batch["text"]):
                if len(shingles) and (name := _class_of(shingles)) not in seen:
                    seen.add(name)
                    tokens.append(prefix(shingles, sketch.value))
                    owners.append(np.full(len(tokens[-1]), name))
                    counts.append(np.full(len(tokens[-1]), len(shingles)))
                    places.append(np.arange(len(tokens[-1])))
            if tokens:
                columns = [np.concatenate(tokens).astype(np.int64), *map(np.concatenate, (owners, counts, places))]
                yield pa.record_batch(list(map(pa.array, columns)), ["token", "class", "n", "place"])

    postings = rows.where("doc_id is not null").select("text").mapInArrow(first_prefixes, "token long, class long, n long, place long")
    of_token = Window.partitionBy("token")
    several = postings.withColumn("_low", F.min("class").over(of_token)).withColumn("_high", F.max("class").over(of_token)).where("_low <> _high")
    shared = several.select("token", "class", "n", "place").dropDuplicates(["token", "class"]).withColumn("holders", F.count(F.lit(1)).over(of_token))
    prefixes = _written(shared.groupBy("class", "n").agg(F.collect_list(F.struct("token", "place", "holders")).alias("prefix")), "prefixes")
    chosen = cut_lineage(_with_prospects(prefixes.select("class", "n", F.inline("prefix"))).join(classes, "class").select("class", "doc_id"))

    named = classes.join(_connected_classes(prefixes, _whole_sets(rows, chosen)), "class")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = named.join(smallest, "component").select("class", "component_id")
    alone = classes.select("class", F.col("doc_id").alias("_first"))
    of_class = alone.join(linked, "class", "left").select("class", F.coalesce("component_id", "_first").alias("_component"))
    return sizes.join(of_class, "class", "left").select("doc_id", "n_shingles", "class", F.coalesce("_component", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """`docs` with the document of the smallest doc_id of each group of near copies; all columns kept.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    groups = near_duplicates(docs)
    extra = groups.groupBy(F.col("doc_id").alias("_id")).agg(F.min("component_id").alias("_kept")).where("_id <> _kept").select("_id")
    return docs.join(extra, docs["doc_id"].cast("long") == extra["_id"], "left_anti")


def _connected_classes(prefixes: DataFrame, sets: DataFrame) -> DataFrame:
    """(class, component) of all classes of `sets`.

    `prefixes` has a row for each class with the shingles it shares.
    """
    # Ranges may part a key that many sets have; each part then has leaders of its own.
    repeated = sets.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1")
    keyed = _likely(sets.select(F.explode("keys").alias("key"), "class", "shingles"), "key", repeated).repartitionByRange("key", "class").sortWithinPartitions("key", "class")
    links = cut_lineage(keyed.mapInArrow(_to_leaders, "src long, dst long").distinct())
    merged = cut_lineage(connected_components(sets.select(F.col("class").alias("node")), links).select(F.col("node").alias("class"), "component"))
    members = prefixes.join(merged, "class").select("class", "n", "component", F.inline("prefix"))
    # Only shingles of several components can connect any.
    mixed = members.groupBy("token").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low <> _high").select("token")
    members = members.join(mixed, "token").join(sets.select("class", "parities"), "class")
    near = cut_lineage(_near_pairs(members, "component", "parities").where(_enough()).select("src", "dst"))
    found = _linked(near, sets)
    for side in ("src", "dst"):
        found = found.join(merged.select(F.col("class").alias(side), F.col("component").alias(f"_{side}")), side)
    rest = cut_lineage(found.select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct())
    if rest.isEmpty():
        return merged
    joined = connected_components(rest.select(F.explode(F.array("src", "dst")).alias("node")), rest).select(F.col("node").alias("component"), F.col("component").alias("_name"))
    return merged.join(joined, "component", "left").select("class", F.coalesce("_name", "component").alias("component"))
