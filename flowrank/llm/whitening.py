"""Whitening of vectors: rotate them onto their principal components and scale each to unit variance.

The scatter of the vectors is summed in exact integers around a centre near
their mean, so it does not depend on how rows are spread over tasks.  A pivoted
Cholesky factor of the covariance shows its rank; one-sided Jacobi rotations make
the factor's columns orthogonal, which gives eigenvalues as squared column norms
and components as columns of length one, without forming the product again.
Only sums over all rows, a square matrix of the vector's length, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Context

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
MAX_SWEEPS = 60

# Products of integers up to this size, and sums of a few of them, are exact in double precision.
_EXACT_ENTRY = 1 << 25

_DIGITS = Context(prec=38)


def finite_vector(vector: Column | str) -> Column:
    """Whether a vector has entries and all of them are numbers."""
    c = F.col(vector) if isinstance(vector, str) else vector
    known = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(c) > 0) & known, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) % len(column):
        raise ValueError("the vectors differ in length")
    return flat.reshape(len(column), -1)


def exact_scatter(entries: np.ndarray) -> np.ndarray:
    """``entries.T @ entries`` of integers, as Python integers."""
    size = np.abs(entries).max(axis=1, initial=0)
    large = size > _EXACT_ENTRY
    total = np.dot(entries[large].astype(object).T, entries[large].astype(object)) if large.any() else 0
    small = entries[~large].astype(np.float64)
    rows = int((1 << 53) // max(int(size[~large].max(initial=0)) ** 2, 1))
    for at in range(0, len(small), rows):
        part = small[at:at + rows]
        total = total + (part.T @ part).astype(np.int64).astype(object)
    return total


def _summed(vectors: DataFrame, values: str, sums: Callable[[np.ndarray], np.ndarray], exact: bool) -> np.ndarray:
    """``sums`` of each batch of vectors, added up over all rows; it returns the same number of sums each time."""
    kind = pa.decimal128(38, 0) if exact else pa.float64()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = sums(_matrix(batch.column(0))).ravel()
                if total is not None and len(part) != len(total):
                    raise ValueError("the vectors differ in length")
                total = part if total is None else total + part
        if total is not None:
            numbers = [_DIGITS.create_decimal(int(x)) for x in total] if exact else total
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(numbers, kind)], names=["place", "part"])

    parts = vectors.select(values).mapInArrow(work, f"place int, part {'decimal(38,0)' if exact else 'double'}")
    found = sorted(parts.groupBy("place").agg(F.sum("part").alias("sum")).collect())
    return np.array([int(r["sum"]) if exact else r["sum"] for r in found], object if exact else float)


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to ``covariance``, and as many columns as its rank.

    Its rows, taken in the order of the pivots, are triangular.
    """
    rest = np.diag(covariance).copy()
    least = len(rest) * np.finfo(float).eps * rest.max(initial=0)
    factor = np.zeros((len(rest), 0))
    taken: list[int] = []
    while len(taken) < len(rest) and rest.max() > least:
        pivot = int(rest.argmax())
        column = (covariance[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        column[taken] = 0
        factor = np.column_stack([factor, column])
        rest -= column ** 2
        taken.append(pivot)
        rest[taken] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; disjoint pairs turn at once."""
    columns = factor.copy()
    count = columns.shape[1]
    close = len(columns) * np.finfo(float).eps
    seats = list(range(count + count % 2))
    for _ in range(MAX_SWEEPS):
        turned = False
        for _ in range(len(seats) - 1):
            half = len(seats) // 2
            pairs = [(a, b) for a, b in zip(seats[:half], reversed(seats[half:]), strict=True) if max(a, b) < count]
            one, other = (np.array(side) for side in zip(*pairs, strict=True))
            x, y = columns[:, one], columns[:, other]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            turn = np.abs(xy) > close * np.sqrt(xx * yy)
            if turn.any():
                turned = True
                ratio = (yy - xx) / np.where(turn, 2 * xy, 1)
                tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cosine = 1 / np.hypot(1, tangent)
                columns[:, one], columns[:, other] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            seats = [seats[0], seats[-1], *seats[1:-1]]
        if not turned:
            return columns
    raise ArithmeticError("the rotations did not converge")


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``rows`` vectors with entry sums ``sums``; ``components`` are columns, the strongest first."""

    rows: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def fit_whitening(vectors: DataFrame, values: str) -> Whitening:
    """Principal components of integer vectors, with their variances (divisor: number of rows).

    Directions without variance have no component, so equal vectors, a single
    one or none give a transform without components.  Vectors must not be null,
    hold nulls or differ in length.
    """
    sums = _summed(vectors, values, lambda x: np.append(x.sum(axis=0), len(x)), exact=True)
    if not len(sums):
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    *sums, rows = sums.tolist()
    centre = [(2 * s + rows) // (2 * rows) for s in sums]
    scatter = _summed(vectors, values, lambda x: exact_scatter(x - np.array(centre)), exact=True).reshape(len(sums), -1)
    # What the rounded centre leaves is taken off in integers, so that only the last division rounds.
    left = np.array([s - rows * c for s, c in zip(sums, centre, strict=True)], object)
    exact = rows * scatter - np.outer(left, left)
    covariance = np.array([[x / rows ** 2 for x in row] for row in exact.tolist()], float)
    columns = orthogonal_columns(pivoted_cholesky(covariance)) if covariance.any() else np.zeros((len(sums), 0))
    variances = (columns ** 2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")
    return Whitening(rows, sums, variances[order], columns[:, order] / np.sqrt(variances[order]), sum(exact.diagonal().tolist()) / rows ** 2)


def whiten(vectors: DataFrame, key: str, values: str, fitted: Whitening, components: int = COMPONENTS) -> DataFrame:
    """``key, deviation, whitened`` of every vector.

    ``whitened`` has the vector's place on each of the first ``components``
    components, in standard deviations from the mean.  ``deviation`` is the exact
    squared distance from the mean times the squared number of rows; it is null
    where 64 bits cannot hold it.
    """
    rows = fitted.rows
    centre = np.array([(2 * s + rows) // (2 * rows) for s in fitted.sums] if rows else [], np.int64)
    left = np.array([s - rows * int(c) for s, c in zip(fitted.sums, centre, strict=True)], np.int64)
    turn = fitted.components[:, :components] / np.sqrt(fitted.variances[:components])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entries = _matrix(batch.column(1)) - centre
                far = (entries.astype(float) * rows - left) ** 2
                fits = far.sum(axis=1) < 2.0 ** 62
                deviation = ((entries * rows - left) ** 2).sum(axis=1)
                places = (entries - left / rows) @ turn
                bounds = pa.array(np.arange(len(places) + 1) * places.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(deviation, mask=~fits), pa.ListArray.from_arrays(bounds, pa.array(places.ravel()))], names=[key, "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, values).mapInArrow(work, f"`{key}` {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, values: str = "whitened") -> float | None:
    """Largest difference between the covariance of whitened vectors and the identity; none without components."""
    sums = _summed(whitened, values, lambda x: np.append(x.sum(axis=0), len(x)), exact=False)
    if len(sums) < 2:
        return None
    mean, rows = sums[:-1] / sums[-1], sums[-1]
    scatter = _summed(whitened, values, lambda x: (x - mean).T @ (x - mean), exact=False).reshape(len(mean), -1)
    return float(np.abs(scatter / rows - np.eye(len(mean))).max())
