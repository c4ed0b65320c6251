"""Whitening of embeddings: rotate and scale them so that their components are uncorrelated with variance 1.

Embeddings are first put on a grid, ``x = floor(64 c) + 1000000`` for each entry c, so that equal vectors
are equal whole numbers.  Mean and covariance are taken over each distinct vector once.

The covariance's eigenvectors come from spectral divide and conquer.  The polar decomposition of the
covariance less a shift gives the projector on all eigenvectors above the shift; with it the matrix is split
into two smaller ones, and these are split in turn.  The polar factor is found by dynamically weighted Halley
steps, which use QR decompositions only.  The matrix has the size of one vector squared, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokoni.llm.common import staged

STEPS_PER_UNIT, OFFSET = 64, 1_000_000
# Larger entries don't fit the grid and count as infinite.
LARGEST = float(1 << 50)
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix; its eigenvalues are the signs of those of ``a``."""
    x, least = a / np.linalg.norm(a), EPS
    for _ in range(20):
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(len(x))]))[0]
        moved = q / r * x + (p - q / r) / np.sqrt(r) * both[:len(x)] @ both[len(x):].T
        moved = (moved + moved.T) / 2
        change, x = np.linalg.norm(moved - x), moved
        least = min(least * (p + q * square) / (1 + r * square), 1 - EPS)
        if change < 10 * EPS * len(x):
            break
    return x


def split(a: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors of ``a`` above and below ``shift``."""
    projector = (polar_factor(a - shift * np.eye(len(a))) + np.eye(len(a))) / 2
    above = int(round(np.trace(projector)))
    start = np.random.default_rng(len(a)).standard_normal((len(a), above))
    for _ in range(2):
        basis = np.linalg.qr(projector @ start, mode="complete")[0]
        start = basis[:, :above]
    return basis[:, :above], basis[:, above:]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(a)

    def solve(part: np.ndarray) -> np.ndarray:
        n = len(part)
        rest = part - np.diag(np.diag(part))
        if n == 1 or np.linalg.norm(rest) <= EPS * scale:
            return np.eye(n)
        middle, mean = np.median(np.diag(part)), np.trace(part) / n
        spread = np.linalg.norm(part - mean * np.eye(n)) / np.sqrt(n)
        best = None
        # A shift may hit an eigenvalue or leave one side empty; the mean of all eigenvalues never does the latter.
        for shift in (middle, mean, *(mean + spread * f for f in (0.05, -0.05, 0.11, -0.11, 0.23, -0.23))):
            high, low = split(part, shift)
            if high.shape[1] and low.shape[1]:
                left = np.linalg.norm(high.T @ part @ low)
                if best is None or left < best[0]:
                    best = left, high, low
                if left <= 10 * n * EPS * scale:
                    break
        if best is None:  # all eigenvalues are equal but for rounding
            return np.eye(n)
        return np.hstack([basis @ solve((inner := basis.T @ part @ basis) / 2 + inner.T / 2) for basis in best[1:]])

    vectors = solve(a)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values)
    return values[order], vectors[:, order]


class Whitening(NamedTuple):
    """What whitens a grid vector: ``(x - sums / n) @ rotation``, and how good that is."""

    n: int
    sums: np.ndarray
    rotation: np.ndarray
    explained: np.ndarray
    identity_error: float


def grid(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + OFFSET)


def grid_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``embeddings`` as vec_id and x, without vectors that are NULL, empty or hold NULL or non-finite entries.

    If lengths differ, only vectors of the most frequent length stay (of equally frequent ones the longest).
    """
    usable = embeddings.where(F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))).where(F.size(column) > 0)
    lengths = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).take(1)
    return usable.where(F.size(column) == (lengths[0]["length"] if lengths else 0)).select("vec_id", grid(F.col(column)).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, summed: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of vectors of an array that ``summed`` makes of each; one array leaves each task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = summed(matrix(batch["x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total.tolist()]})

    parts = vectors.select("x").mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("place", "value"))
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([r["value"] for r in rows])


def products(mean: np.ndarray, rotation: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The entries of the scatter matrix of rotated vectors."""
    centred = (x - mean) @ rotation
    return (centred.T @ centred).ravel()


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn the whitening of ``vectors`` (x); None if there are none.

    Directions in which the vectors don't vary are no components.
    """
    distinct = staged(vectors.select("x").distinct(), "whitening")
    n, *sums = _total(distinct, lambda x: np.append(len(x), x.sum(0)), "long").tolist() or [0]
    if not n:
        return None
    sums = np.array(sums)
    mean, d = sums / n, len(sums)
    covariance = _total(distinct, partial(products, mean, np.eye(d)), "double").reshape(d, d) / n
    values, directions = eigenvectors(covariance)
    kept = int((values[:components] > 1e-11 * max(values[0], 0)).sum()) if values[0] > 0 else 0
    rotation = directions[:, :kept] / np.sqrt(values[:kept])
    error = 0.0
    if kept:
        whitened = _total(distinct, partial(products, mean, rotation), "double").reshape(kept, kept) / n
        error = float(np.abs(whitened - np.eye(kept)).max())
    return Whitening(n, sums, rotation, values[:kept] / max(np.trace(covariance), EPS), error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (a list with the value of each component) of every row of ``vectors``.

    deviation is the squared distance of n x from the sums, exact; NULL if it doesn't fit 64 bits.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, rotation = shared.value[:3]
        for batch in batches:
            away = matrix(batch["x"]) * n - sums if len(batch) else np.empty((0, len(sums)), np.int64)
            size = np.einsum("ij,ij->i", away.astype(float), away.astype(float))
            values = away / n @ rotation
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "deviation": pa.array(np.einsum("ij,ij->i", away, away), mask=size > 9.2e18),
                "whitened": pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), values.ravel())})

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(apply, "vec_id long, deviation long, whitened array<double>")


def whitened_components(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """One row for each usable row of ``embeddings`` (vec_id, embedding) and component.

    It has vec_id, component (from 1, by falling variance), n (distinct vectors), deviation, whitened, explained (the component's
    share of the variance) and identity_error (how far the whitened vectors' covariance is from the identity).  Repeated rows
    each give their own rows but count once in the fit.
    """
    vectors = grid_vectors(embeddings)
    model = fit(vectors, components)
    if model is None or not len(model.explained):
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        rows = vectors.limit(0).select(F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("deviation"), F.array(F.lit(0.0)).alias("whitened"))
    else:
        rows = whiten(vectors, model)
    explained = F.array(*map(F.lit, model.explained.tolist() or [0.0]))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
