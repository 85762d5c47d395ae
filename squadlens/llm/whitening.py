"""Whitened embeddings: principal components by Chebyshev-filtered subspace iteration.

Vectors are put on a grid of 1/64 and held as integers, so their number and sums are exact
and every vector can be centred before anything is multiplied. The covariance is never
formed. A pass over all vectors multiplies it with a block of directions, and only that
product, whose size doesn't depend on the number of vectors, comes back.

A Chebyshev polynomial of the covariance, one pass for each degree, damps the part of the
spectrum that isn't wanted. The block is then made orthonormal, and a small eigenproblem
within it (Rayleigh-Ritz) gives the components. This goes on until each of them is
certified: the covariance times the component differs from its multiple by round-off only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Further directions in the block: the more, the wider the gap that the filter works with.
GUARDS = 24
STEPS = 64
SHIFT = 1_000_000
#: Entries beyond are held at this value.
LARGEST = float(1 << 61)
CHUNK_ENTRIES = 1 << 20
#: How much more the filter may raise the first component than the last wanted one.
SPREAD = 1e8
LONGEST_FILTER = 24
LANCZOS_STEPS = 8
#: Relative to the largest eigenvalue.
CERTIFIED = 2e-14
NEARLY_CERTIFIED = 1e-11

SCHEMA = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _chunks(batch: pa.RecordBatch, width: int | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(ids, vectors as integers) of the rows without null or non-finite entries, by vector length.

    With `width`, vectors of another length are left out.
    """
    ids, vectors = batch.column(0), batch.column(1)
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in [width] if width else np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        step = max(1, CHUNK_ENTRIES // length)
        for first in range(0, len(rows), step):
            some = pa.array(rows[first:first + step])
            entries = pc.fill_null(vectors.take(some).flatten().cast(pa.float64()), math.nan)
            values = entries.to_numpy(zero_copy_only=False).reshape(-1, length)
            whole = np.isfinite(values).all(axis=1)
            grid = np.clip(np.floor(values[whole] * STEPS), -LARGEST, LARGEST).astype(np.int64) + SHIFT
            if len(grid):
                yield ids.take(some).filter(pa.array(whole)), grid


@dataclass
class Centre:
    """The number of vectors and their exact sums; the mean is `floor` plus `rest` / n."""

    n: int
    sums: list[int]

    def __post_init__(self) -> None:
        self.floor = np.array([s // self.n for s in self.sums], np.int64)
        self.rest = np.array([s % self.n for s in self.sums], np.int64)

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (grid - self.floor) - self.rest / self.n

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """The exact sum of (n * x - sum)^2 for each vector; None beyond 64 bits."""
        away = grid - self.floor
        largest = (int(np.abs(away).max()) + 1) * self.n
        if largest * largest * grid.shape[1] >= 1 << 63:
            away = away.astype(object)
        sums = ((away * self.n - self.rest) ** 2).sum(axis=1)
        return [int(s) if s < 1 << 63 else None for s in sums]


def _centre(vectors: DataFrame) -> Centre | None:
    """The exact sums over the vectors of the commonest length (the greatest of several)."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, grid in _chunks(batch):
                # Two halves, as a sum of large entries could pass 64 bits.
                halves = [(grid >> 31).sum(axis=0), (grid & (1 << 31) - 1).sum(axis=0)]
                yield pa.record_batch([pa.array([grid.shape[1]], pa.int32()), pa.array([len(grid)], pa.int64()), *(pa.array([h]) for h in halves)],
                                      ["width", "n", "high", "low"])

    parts = vectors.mapInArrow(sums, "width int, n long, high array<long>, low array<long>")
    parts = parts.select("width", "n", F.posexplode(F.arrays_zip("high", "low")).alias("at", "half"))
    total = [F.sum(F.col(f"half.{h}").cast("decimal(20,0)")).alias(h) for h in ("high", "low")]
    per_entry = parts.groupBy("width", "at").agg(F.sum("n").alias("n"), *total)
    widest = per_entry.where("at = 0").orderBy(F.desc("n"), F.desc("width")).select("width").first()
    if not widest:
        return None
    rows = per_entry.where(F.col("width") == widest["width"]).orderBy("at").collect()
    return Centre(rows[0]["n"], [(int(r["high"]) << 31) + int(r["low"]) for r in rows])


def _summed(vectors: DataFrame, centre: Centre, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `part` of the centred vectors over all chunks, added up by Spark."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(centre.centred(grid)) for batch in batches for _, grid in _chunks(batch, len(centre.sums)))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array([total])], ["part"])

    added = vectors.mapInArrow(parts, "part array<double>").select(F.posexplode("part").alias("at", "value"))
    return np.array([r["value"] for r in sorted(added.groupBy("at").agg(F.sum("value").alias("value")).collect())])


class Covariance:
    """The covariance of all vectors, known only by its products with blocks of directions."""

    def __init__(self, vectors: DataFrame, centre: Centre) -> None:
        self.vectors, self.centre, self.size, self.trace = vectors, centre, len(centre.sums), 0.0

    def times(self, block: np.ndarray) -> np.ndarray:
        """One pass over all vectors. It also gives the trace."""
        def part(x: np.ndarray) -> np.ndarray:
            return np.r_[np.ravel(x.T @ (x @ block)), np.einsum("ij,ij->", x, x)]

        total = _summed(self.vectors, self.centre, part) / self.centre.n
        self.trace = float(total[-1])
        return total[:-1].reshape(block.shape)

    def least_eigenvalue(self, rng: np.random.Generator) -> float:
        """A value near the least eigenvalue, and rather below it, by a few Lanczos steps."""
        basis = rng.normal(size=(self.size, 1))
        basis /= np.linalg.norm(basis)
        for _ in range(min(LANCZOS_STEPS, self.size)):
            product = self.times(basis[:, -1:])
            product -= basis @ (basis.T @ product)
            product -= basis @ (basis.T @ product)
            left = float(np.linalg.norm(product))
            if left <= NEARLY_CERTIFIED * self.trace:
                return 0.0
            basis = np.c_[basis, product / left]
        inner = basis[:, :-1]
        return max(0.0, float(np.linalg.eigvalsh(inner.T @ self.times(inner))[0]) - left)


def _filter(covariance: Covariance, block: np.ndarray, product: np.ndarray, values: np.ndarray, wanted: int, low: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, small between `low` and the block's least value, times the block.

    It is scaled to 1 at the largest eigenvalue. `product` is the covariance times the block.
    """
    high = max(values[-1], 1e-9 * values[0])
    low = min(low, high / 2)
    middle, half = (high + low) / 2, (high - low) / 2
    first, last = (math.acosh(max(1.0, (v - middle) / half)) for v in (values[0], values[wanted - 1]))
    degree = int(min(LONGEST_FILTER, max(1.0, math.log(SPREAD) / max(first - last, 1e-9))))
    start = scale = half / (values[0] - middle)
    before, now = block, (product - middle * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / start - scale)
        before, now = now, (covariance.times(now) - middle * now) * (2 * following / half) - before * (scale * following)
        scale = following
    return now


def principal_components(covariance: Covariance, components: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) by falling eigenvalue, without those that are 0 to double precision."""
    rng = np.random.default_rng(seed)
    block = np.linalg.qr(rng.normal(size=(covariance.size, min(covariance.size, components + GUARDS))))[0]
    low = covariance.least_eigenvalue(rng) if block.shape[1] < covariance.size else 0.0
    wanted, last = min(components, covariance.size), math.inf
    while True:
        product = covariance.times(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        if values[0] <= 0:
            return values[:0], block[:, :0]
        error = np.linalg.norm(product - block * values, axis=0)[:wanted].max() / values[0]
        if error <= CERTIFIED or (error <= NEARLY_CERTIFIED and error > last / 2):
            kept = values[:wanted] > covariance.size * 1e-14 * values[0]
            return values[:wanted][kept], block[:, :wanted][:, kept]
        last = error
        block = np.linalg.qr(_filter(covariance, block, product, values, wanted, low))[0]


def whiten(df: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    `whitened` is the centred vector along the component, scaled to variance 1. `explained`
    is the component's share of all variance, `identity_error` the largest difference of
    the whitened covariance from the identity. `deviation` is the exact sum of
    (n * x - sum)^2; null if it passes 64 bits.

    Left out are null vectors, those with null or non-finite entries, and those of another
    length than most. Components without variance can't be scaled and have no rows, so equal
    vectors, or a single one, give none. Rows that share an id, or have none, count like others.
    """
    vectors = df.select(F.col(vec_id).alias("vec_id"), vector)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    none = df.sparkSession.createDataFrame([], f"vec_id {kind}, {SCHEMA}")
    centre = _centre(vectors)
    if not centre:
        return none
    covariance = Covariance(vectors, centre)
    values, directions = principal_components(covariance, components)
    k = len(values)
    if not k:
        return none
    scaled, explained = directions / np.sqrt(values), values / covariance.trace

    def moments(x: np.ndarray) -> np.ndarray:
        y = x @ scaled
        return np.r_[np.ravel(y.T @ y), y.sum(axis=0)]

    total = _summed(vectors, centre, moments) / centre.n
    means = total[k * k:]
    identity_error = float(np.abs(total[:k * k].reshape(k, k) - np.outer(means, means) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, grid in _chunks(batch, len(centre.sums)):
                rows = np.repeat(np.arange(len(grid)), k)
                deviations = pa.array(centre.deviations(grid), pa.int64())
                yield pa.record_batch(
                    [ids.take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(grid))), pa.array(np.full(len(rows), centre.n)),
                     deviations.take(pa.array(rows)), pa.array(np.ravel(centre.centred(grid) @ scaled)),
                     pa.array(np.tile(explained, len(grid))), pa.array(np.full(len(rows), identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, f"vec_id {kind}, {SCHEMA}")
