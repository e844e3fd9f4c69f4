"""Whitening of integer vectors by shifted CholeskyQR: uncorrelated components of variance one.

The centred rows form a tall matrix X that no machine holds. A pass over the rows adds up the small Gram
matrix of X, whose Cholesky factor R turns X into rows that are closer to orthogonal (X times the inverse
of R, by a triangular solve in each task). A small shift keeps the factorisation stable where
dimensions are nearly dependent, and further passes remove what the shift and rounding have left. The
product of the factors has the singular values and right singular vectors of X: the principal
components, without ever squaring the condition number as a covariance matrix does.

Centring is exact: sums are integers, and n * x - S is formed before anything is rounded.

Defined results: vectors that are NULL or hold NULL take no part, nor do those of another length than
most (of the longer one if two are equally frequent); directions without variance are no components,
so equal vectors, or a single one, give no rows; repeated rows count as often as they occur; a ``deviation``
beyond the range of a long is NULL. A NULL id passes through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 3
#: Tasks that add up the matrices of all others; the driver gets one matrix from each.
MERGERS = 16
#: Singular values below this part of the largest one are rounding errors.
RANK = 1e-11
LONG = 1 << 63


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _one(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    if total is not None:
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})


def added_up(vectors: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray:
    """The sum over all rows of a statistic of small, fixed size and type ``kind``; each task holds one at a time."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if len(b):
                part = statistic(_matrix(b.column(0)))
                total = part if total is None else total + part
        yield from _one(total)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            for part in b.column(0):
                read = np.frombuffer(part.as_py(), kind)
                total = read.copy() if total is None else total + read
        yield from _one(total)

    parts = vectors.select("vector").mapInArrow(per_task, "total binary").repartition(MERGERS).mapInArrow(merged, "total binary")
    return np.sum([np.frombuffer(r["total"], kind) for r in parts.collect()], axis=0)


@dataclass(frozen=True)
class Centre:
    """Number of vectors and their sum per dimension."""

    n: int
    sums: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x - S, exact."""
        if len(x) and int(np.abs(x).max()) >= (LONG >> 2) // self.n:
            raise OverflowError("entries times the number of vectors exceed 64 bits")
        return x * self.n - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n


def _factor(gram: np.ndarray, rows: int, last: bool) -> np.ndarray:
    """An upper triangular R with R'R = gram; but for the last pass, gram is shifted to be safely positive."""
    width = len(gram)
    if last:
        values, vectors = np.linalg.eigh(gram)
        return np.linalg.qr(np.sqrt(np.maximum(values, 0))[:, None] * vectors.T, mode="r")
    shift = 11 * (rows * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + min(shift, np.trace(gram) / width) * np.eye(width)).T


def triangular_factor(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """R of the QR decomposition of the centred vectors, composed from the factor of each pass."""
    width = len(centre.sums)
    composed, steps = np.eye(width), []
    for i in range(PASSES):

        def gram(x: np.ndarray, steps: list[np.ndarray] = list(steps)) -> np.ndarray:
            q = centre.centred(x)
            for r in steps:
                q = np.linalg.solve(r.T, q.T).T
            return (q.T @ q).ravel()

        total = added_up(vectors, gram).reshape(width, width)
        if not total.any():
            return total
        steps.append(_factor(total, centre.n, i == PASSES - 1))
        composed = steps[-1] @ composed
    return composed


def _exact_squares(deviations: np.ndarray) -> list[int | None]:
    """Row sums of squares, exact; None beyond 64 bits."""
    if len(deviations) and float((deviations.astype(float) ** 2).sum(axis=1).max()) < LONG / 2:
        return (deviations**2).sum(axis=1).tolist()
    sums = (sum(v * v for v in row) for row in deviations.tolist())
    return [s if s < LONG else None for s in sums]


RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 32, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """One row for every vector and component (numbered from 1 by falling variance), up to ``components``.

    ``whitened`` is the vector's coordinate, ``explained`` the component's share of all variance,
    ``deviation`` the squared length of n * x - S, and ``identity_error`` the largest entry by which the covariance
    of all coordinates, measured in a last pass, departs from the identity.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<bigint>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {RESULT}"
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == usual["width"])
    counted = added_up(rows, lambda x: np.append(len(x), x.sum(axis=0)), np.int64)
    centre = Centre(int(counted[0]), counted[1:])
    _, singular, directions = np.linalg.svd(triangular_factor(rows, centre))
    used = min(components, int((singular > RANK * singular[0]).sum()))
    if not used:
        return spark.createDataFrame([], schema)
    variance = singular**2 / centre.n
    axes = directions[:used]
    axes = axes * np.sign(axes[np.arange(used), np.abs(axes).argmax(axis=1)])[:, None]  # the sign is free; this one is reproducible
    projection = (axes / np.sqrt(variance[:used])[:, None]).T
    explained = variance[:used] / variance.sum()

    def covariance(x: np.ndarray) -> np.ndarray:
        w = centre.centred(x) @ projection
        return (w.T @ w).ravel() / centre.n

    error = float(np.abs(added_up(rows, covariance).reshape(used, used) - np.eye(used)).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column("vector"))
            size = len(x) * used
            repeated = pa.array(np.repeat(np.arange(len(x)), used))
            columns = {
                "vec_id": b.column("vec_id").take(repeated),
                "component": pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(size, centre.n)),
                "deviation": pa.array(_exact_squares(centre.deviations(x)), pa.int64()).take(repeated),
                "whitened": pa.array((centre.centred(x) @ projection).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(size, error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(projected, schema)
