"""Whitening of embedding vectors: projections on their strongest components, scaled to unit variance.

Entries are rounded down to steps of 1/256 and each distinct vector counts once, so copies do
not bend the statistics. Sums and the covariance are gathered by Spark, one partial result per
task. Only the covariance, whose size depends on the width of the vectors alone, reaches the
driver. Its eigenvectors are first found in single precision and then corrected by matrix
multiplications in extended precision (the refinement of Ogita and Aishima), which doubles the
number of right digits per step. Components whose eigenvalues lie too close together for that
are separated by a decomposition of their own, shifted by their common value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkclassify.sources.scratch import materialize

STEPS_PER_UNIT = 256
MOST_STEPS = 12
LONGEST = (1 << 63) - 1


def _correct(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One refinement step: better eigenvectors, the eigenvalues, which pairs of them are too
    close to be told apart at this precision, and the size of the correction."""
    off_unit = np.eye(len(a), dtype=a.dtype) - x.T @ x
    turned = x.T @ (a @ x)
    values = np.diag(turned) / (1 - np.diag(off_unit))
    rounding = 16 * len(a) * float(np.finfo(a.dtype).eps)
    unsure = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float))
                  + np.linalg.norm(a.astype(float)) * (np.linalg.norm(off_unit.astype(float)) + rounding))
    gap = values[None, :] - values[:, None]
    near = np.abs(gap) <= unsure
    change = np.where(near, off_unit / 2, (turned + values[None, :] * off_unit) / np.where(near, 1, gap))
    return x + x @ change, values, near, float(np.abs(change).max())


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix."""
    a = np.asarray(a, dtype=np.longdouble)
    scale = np.abs(a).max(initial=0)
    if len(a) < 2 or not scale:
        return np.diag(a).copy(), np.eye(len(a), dtype=a.dtype)
    x = np.linalg.eigh((a / scale).astype(np.float32))[1].astype(a.dtype)
    noise = 4 * len(a) * np.finfo(a.dtype).eps
    for _ in range(MOST_STEPS):
        x, values, near, size = _correct(a, x)
        if size < noise:
            break
    order = np.argsort(-values, kind="stable")
    x, values, near = x[:, order], values[order], near[np.ix_(order, order)]
    starts = np.flatnonzero(np.append(True, ~np.diag(near, 1)))  # neighbours in a cluster are near each other
    for first, end in zip(starts, np.append(starts[1:], len(a))):
        if end - first > 1:
            part, middle = x[:, first:end], values[first:end].mean()
            inner = part.T @ (a @ part - middle * part)
            inner = (inner + inner.T) / 2
            if noise * scale < np.abs(inner).max() < scale / 4:  # each level tells smaller differences apart
                own, turn = eigenvectors(inner)
                x[:, first:end], values[first:end] = part @ turn, own + middle
    for _ in range(2):  # each step squares what is left of the error
        x = x + x @ (np.eye(len(a), dtype=a.dtype) - x.T @ x) / 2
    return values, x


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    return np.concatenate([np.zeros((0, width), np.int64), *(c.flatten().to_numpy().reshape(-1, width) for c in chunks)])


def _fixed_point(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))


def _complete(vector: Column) -> Column:
    """Neither NULL nor holding NULL, NaN or an infinite entry."""
    return vector.isNotNull() & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))


@dataclass(frozen=True)
class Whitening:
    """Statistics of the distinct vectors and their strongest components (columns)."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    @property
    def width(self) -> int:
        return len(self.sums)

    def apply(self, fixed: Column) -> Column:
        """Struct of ``deviation`` (exact sum over dimensions of (n*x - sum)^2, NULL beyond 64
        bits) and ``whitened`` (one value per component) for a fixed-point vector."""
        n, sums, width = self.n, self.sums, self.width
        scaled = self.components / np.sqrt(self.eigenvalues)
        means = np.array(sums, dtype=float) / max(n, 1)
        exact = int((LONGEST // max(width, 1)) ** 0.5)

        def deviations(x: np.ndarray) -> list[int | None]:
            largest = n * int(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, sums), default=0)
            if largest < exact:
                return ((n * x - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
            totals = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x.tolist()]
            return [t if t <= LONGEST else None for t in totals]

        @F.arrow_udf(T.StructType([T.StructField("deviation", T.LongType()),
                                   T.StructField("whitened", T.ArrayType(T.DoubleType()))]))
        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                x = _matrix(vectors, width)
                values = (x - means) @ scaled
                ends = np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1]
                yield pa.StructArray.from_arrays(
                    [pa.array(deviations(x), pa.int64()), pa.ListArray.from_arrays(ends, values.ravel())],
                    ["deviation", "whitened"])

        return project(fixed)


def _totals(distinct: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, dtype=np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), width)
            total += np.append(x.sum(axis=0), len(x))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(total)], ["i", "total"])

    rows = (distinct.mapInArrow(add, "i long, total long").groupBy("i")
            .agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect())
    total = [0] * (width + 1)
    for row in rows:
        total[row["i"]] = int(row["total"])
    return total[-1], total[:-1]


def _covariance(distinct: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    width, means = len(sums), np.array(sums, dtype=float) / max(n, 1)
    upper = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch.column(0), width) - means
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])],
                                         ["i", "j", "total"])

    cells = (distinct.mapInArrow(multiply, "i long, j long, total double")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow())
    covariance = np.zeros((width, width))
    i, j = cells["i"].to_numpy(), cells["j"].to_numpy()
    covariance[i, j] = covariance[j, i] = cells["total"].to_numpy() / max(n, 1)
    return covariance


def fit(distinct: DataFrame, width: int, components: int = 4) -> Whitening:
    """Statistics and components of the distinct fixed-point vectors in the column ``x``.

    Components without variance are left out, so there can be fewer than asked for. Each is
    turned so that its largest entry is positive."""
    n, sums = _totals(distinct, width)
    covariance = _covariance(distinct, n, sums)
    values, vectors = eigenvectors(covariance)
    kept = [k for k in range(min(components, width)) if values[k] > width * np.finfo(float).eps * values[0]]
    vectors = vectors[:, kept]
    turns = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(kept))]) if kept else 1
    return Whitening(n, sums, (vectors * turns).astype(float), values[kept].astype(float), float(np.trace(covariance)))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened distinct vectors and the identity."""
    size = len(model.eigenvalues)
    if not size:
        return 0.0
    whitened = distinct.select(model.apply(F.col("x"))["whitened"].alias("w"))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    row = whitened.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs))


def whiten(embeddings: DataFrame, components: int = 4, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: the id, ``component`` (from 1, strongest first), ``n``
    (distinct vectors), ``deviation``, ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (how far the whitened vectors are from unit covariance).

    Vectors that are NULL or hold NULL, NaN or infinite entries are left out, and so are those
    of another length than most distinct vectors have (ties: the longer). Missing and repeated
    ids do not matter, as each row is projected by itself; other columns are ignored. Without
    any variance, as for an empty table or copies of one vector, there are no rows."""
    fixed = (embeddings.select(F.col(id_col), F.col(vector_col).alias("vector")).where(_complete(F.col("vector")))
             .select(F.col(id_col), _fixed_point(F.col("vector")).alias("x")))
    distinct = materialize(fixed.select("x").distinct(), label="distinct-vectors")
    widths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = widths["width"] if widths else 0
    distinct = distinct.where(F.size("x") == width)
    model = fit(distinct, width, components)
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.eigenvalues]).cast("array<double>")
    return (fixed.where(F.size("x") == width).select(F.col(id_col), model.apply(F.col("x")).alias("found"))
            .select(id_col, "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
            .select(id_col, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(identity_error(distinct, model)).alias("identity_error")))
