"""Whitened embeddings: their leading principal components, scaled to variance 1.

Components come from Golub-Kahan-Lanczos bidiagonalisation.  The centred vectors are the rows
of a matrix X that stays distributed: each step multiplies it by one vector and its transpose by
the result, in one pass, and the small bidiagonal matrix that the steps leave has X's largest
singular values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.sources.store import materialize

# Entries of a matrix that a task holds at a time.
BLOCK = 1 << 21
# A component counts as found when its residual is this small beside the largest singular value.
CONVERGED = 1e-14
# Deviations under this share of the largest one are rounding errors of 0.
RANK = 1e-10
LARGEST = 10**38 - 1


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """The entries of ``vector`` as whole steps of 1/scale, plus ``offset``, so that sums of them are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset)


def is_finite(vector: Column) -> Column:
    """Whether ``vector`` has entries and all are numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def blocks(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The vectors of ``column`` as matrices of at most BLOCK entries."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    for a in range(0, len(x), max(1, BLOCK // width)):
        yield x[a : a + max(1, BLOCK // width)]


def summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all ``vectors`` (x) of what ``measure`` gives for each block of them."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(x) for batch in batches for x in blocks(batch.column(0), width))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["i", "part"])

    parts = vectors.select("x").mapInArrow(of_batches, "i int, part double")
    totals = parts.groupBy("i").agg(F.sum("part").alias("part")).collect()
    return np.array([part for _, part in sorted(map(tuple, totals))])


@dataclass
class Components:
    """Number and exact sums of the vectors, unit components by falling variance, and each one's share of all variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.directions.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[Decimal | None]:
        """Squared distance of each vector to the mean, times n squared, exactly; None beyond 38 digits."""
        reach = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if reach**2 * len(self.sums) < 1 << 63 else object
        far = ((self.n * x.astype(kind) - np.array(self.sums, kind)) ** 2).sum(axis=1).tolist()
        return [Decimal(d) if d <= LARGEST else None for d in far]


def away_from(v: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``v`` without its parts along the orthonormal rows of ``others``; the second time removes what rounding left."""
    for _ in range(2):
        v = v - others.T @ (others @ v)
    return v


def bidiagonalise(vectors: DataFrame, mean: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values of the centred ``vectors`` (x) and their right singular vectors.

    A left vector of the bidiagonalisation has an entry for each row of X.  It is X times some
    short vector, which is what is kept, so nothing as long as the table is stored, and every
    task works its entries out anew to keep the next left vector orthogonal to all before.
    """
    d = len(mean)
    random = np.random.default_rng(0)
    right, left, back = np.zeros((0, d)), np.zeros((0, d)), np.zeros((0, d))
    band = np.zeros((d, d))
    v = random.standard_normal(d)
    v, beta = v / np.linalg.norm(v), 0.0
    for j in range(d):
        right = np.vstack((right, v))
        z = v - beta * left[-1] if beta else v
        factors = np.column_stack((z, left.T))

        def products(x: np.ndarray, factors: np.ndarray = factors) -> np.ndarray:
            centred = x - mean
            along = centred @ factors
            return np.concatenate((along.T @ along[:, 0], centred.T @ along[:, 0]))

        got = summed(vectors, d, products)
        size, overlap, image = got[0], got[1 : j + 1], got[j + 1 :]
        z, image = z - left.T @ overlap, image - back.T @ overlap
        alpha = np.sqrt(max(0.0, size - overlap @ overlap))
        scale = max(np.abs(band).max(), alpha)
        alive = alpha > 1e-13 * scale
        band[j, j] = alpha if alive else 0
        left = np.vstack((left, z / alpha if alive else 0 * z))
        back = np.vstack((back, image / alpha if alive else 0 * image))
        v = away_from(back[-1] - alpha * v if alive else 0 * v, right)
        beta = np.linalg.norm(v)
        outer, values, inner = np.linalg.svd(band[: j + 1, : j + 1])
        if j + 1 == d or (j + 1 >= 4 * k and (beta * np.abs(outer[-1, :k]) <= CONVERGED * values[0]).all()):
            break
        if beta <= 1e-13 * scale:
            v, beta = away_from(random.standard_normal(d), right), 0.0
        else:
            band[j, j + 1] = beta
        v /= np.linalg.norm(v)
    return values[:k], (inner @ right)[:k]


def fit(vectors: DataFrame, k: int) -> Components:
    """The ``k`` leading principal components of ``vectors`` (x, an array of long), fewer if the rest have no variance."""
    width = vectors.select(F.max(F.size("x"))).first()[0] or 0
    sums = [F.sum(F.col("x")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(width)]
    row = vectors.agg(F.count(F.lit(1)), *sums).first()
    n, totals = row[0], [int(s) for s in row[1:]]
    if not n:
        return Components(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    mean = np.array([s / n for s in totals])
    whole = summed(vectors, width, lambda x: np.array([((x - mean) ** 2).sum()]))[0]
    values, directions = bidiagonalise(vectors, mean, k) if whole else (np.zeros(0), np.zeros((0, width)))
    kept = values**2 > RANK * whole
    directions = directions[kept]
    directions = np.array([v * np.sign(v[np.abs(v).argmax()]) for v in directions]).reshape(-1, width)
    return Components(n, totals, directions, values[kept] ** 2 / n, values[kept] ** 2 / whole if whole else values)


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Project ``vectors`` (vec_id, x) on their ``k`` leading principal components, each scaled to variance 1.

    ``x`` is an array of long; ``fixed_point`` makes one of an array of floats.  Returns one row
    per vector: vec_id, n (the number of vectors), deviation (its squared distance to the mean
    times n squared, exact, null beyond 38 digits), whitened and explained (arrays by falling
    variance; explained is a component's share of all variance) and identity_error, the largest
    entry of whitened's covariance minus the identity.

    Vectors that are null, empty or hold a null are left out, as are those of another length
    than the longest.  Repeated rows count each time.  Components without variance are left out,
    so the arrays are shorter if fewer than ``k`` have any, and empty if all vectors are equal.
    Other columns are ignored.
    """
    read = vectors.select("vec_id", "x").where(F.size("x") > 0).where(F.forall("x", lambda c: c.isNotNull()))
    read = materialize(read, "vectors")
    width = read.select(F.max(F.size("x"))).first()[0] or 0
    read = read.where(F.size("x") == width)
    model = fit(read, k)
    found = len(model.variances)

    def products(x: np.ndarray) -> np.ndarray:
        w = model.whiten(x)
        return np.concatenate((w.sum(axis=0), (w.T @ w).ravel()))

    error = 0.0
    if found:
        got = summed(read, width, products) / model.n
        error = float(np.abs(got[found:].reshape(found, found) - np.outer(got[:found], got[:found]) - np.eye(found)).max())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x in blocks(batch.column(1), width):
                rows = pa.array(list(model.whiten(x)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(x)), pa.array(model.deviations(x), pa.decimal128(38, 0)), rows], ["vec_id", "deviation", "whitened"])
                at += len(x)

    id_type = read.schema["vec_id"].dataType.simpleString()
    scored = read.mapInArrow(of_batches, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return scored.select("vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
