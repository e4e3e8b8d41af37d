"""Whitening: vectors on their principal axes, each with unit variance.

Tasks sum up the centred products of their own vectors. The small covariance matrix is then
solved in single precision, and the eigenvectors are refined in double precision by matrix
products alone (Ogita and Aishima, 2018 and 2019).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.llm.columns import quoted, unused_name
from halflife.llm.vectors import matrix


@dataclass(frozen=True)
class Whitening:
    """What a table of vectors is whitened with.

    ``sums`` are whole numbers where the vectors are. ``axes`` has a unit eigenvector of the
    covariance per row, by falling ``variances``; ``total_variance`` counts all axes.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.n)


def complete_vectors(rows: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector is neither null nor empty, nor holds a null or non-finite entry, nor has
    another length than most (the shorter of two as frequent ones)."""
    vector = F.col(quoted(vector_column))
    whole = rows.where(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usual = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return whole.where(F.size(vector) == (usual.length if usual else 0))


def _per_task(vectors: DataFrame, add: Callable[[np.ndarray], np.ndarray], kind: str) -> DataFrame:
    """(row, value): for each task the sum of ``add`` over slices of its vectors, row by row."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = add(batch.column(0).slice(at, 4096))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"row": pa.array(range(len(total)), pa.int32()), "value": pa.array(list(total))})

    return vectors.mapInArrow(summed, f"row int, value array<{kind}>")


def _totals(parts: DataFrame, kind: str) -> np.ndarray:
    """The tasks' results added up, each matrix row apart from the others; a matrix of one row per ``row``."""

    def add(group: pa.Table) -> pa.Table:
        values = group["value"].combine_chunks()
        total = values.flatten().to_numpy().reshape(len(values), -1).sum(axis=0)
        return pa.table({"row": group["row"].slice(0, 1), "value": pa.array([total])})

    rows = parts.groupBy("row").applyInArrow(add, f"row int, value array<{kind}>").orderBy("row").toArrow()
    return rows["value"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 0))


def moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance of the one array column of ``vectors``, read twice: the
    products are those of vectors with the mean taken off, so a large mean costs no digits."""
    whole = vectors.schema[0].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")

    def counted(column: pa.Array) -> np.ndarray:
        values = column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64 if whole else np.float64)
        return np.concatenate(([len(column)], values.sum(axis=0)))[None, :]

    kind = "long" if whole else "double"
    first = _totals(_per_task(vectors, counted, kind), kind)
    if not len(first):
        return 0, np.zeros(0), np.zeros((0, 0))
    n, sums = int(first[0, 0]), first[0, 1:]
    mean = sums / n

    def products(column: pa.Array) -> np.ndarray:
        centred = matrix(column) - mean
        return centred.T @ centred

    covariance = _totals(_per_task(vectors, products, "double"), "double") / n
    return n, sums, (covariance + covariance.T) / 2


def _clusters(values: np.ndarray, apart: float) -> list[np.ndarray]:
    """Places of values that a chain of steps of at most ``apart`` connects; only true groups."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > apart) + 1)
    return [g for g in groups if len(g) > 1]


def refined_eigenvectors(a: np.ndarray, most_steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix.

    Starts from a solution in single precision. Each step measures in double precision how far
    the vectors are from orthonormal and from diagonalising ``a``, and corrects both at once. That
    needs eigenvalues further apart than the present error. Closer ones are only made orthonormal
    and then told apart by solving ``a`` within the space that they span, shifted by
    their mean so that small differences keep their digits.
    """
    scale = float(np.abs(a).max()) if a.size else 0.0
    if scale == 0:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    one, size, last = np.eye(len(a)), np.linalg.norm(a, 2), np.inf
    for _ in range(most_steps):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        apart = 2 * (np.linalg.norm(s - np.diag(values), 2) + size * np.linalg.norm(r, 2))
        gaps = values[None, :] - values[:, None]
        far = np.abs(gaps) > apart
        step = np.where(far, (s + values * r) / np.where(far, gaps, 1), r / 2)
        x = x + x @ step
        for group in _clusters(values, apart):
            inside = x[:, group]
            middle = values[group].mean()
            within = inside.T @ (a @ inside - middle * inside)
            x[:, group] = inside @ np.linalg.eigh((within + within.T) / 2)[1]
        # Steps shrink with the square of the error until only rounding is left.
        change = np.linalg.norm(step[far]) if far.any() else 0.0
        if change < 1e-15 * len(a) or (change >= last / 2 and change < 1e-10):
            break
        last = change
    # Where eigenvalues almost meet, the last step's rounding is large enough to skew axes.
    for _ in range(2):
        x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def fit_whitening(rows: DataFrame, vector_column: str = "embedding", most_axes: int = 8) -> Whitening:
    """Fit on all of ``rows``, as ``complete_vectors`` gives them.

    Axes without variance can't be scaled and are left out, so equal vectors have none.
    """
    n, sums, covariance = moments(rows.select(quoted(vector_column)))
    variances, axes = refined_eigenvectors(covariance)
    # What rounding leaves of a variance that is zero.
    kept = np.flatnonzero(variances[:most_axes] > len(variances) * 1e-14 * max(variances, default=0))
    return Whitening(n, sums, axes.T[kept], variances[kept], float(np.trace(covariance)) if n else 0.0)


def whiten(rows: DataFrame, model: Whitening, vector_column: str = "embedding", whitened_column: str = "whitened") -> DataFrame:
    """Add ``whitened_column``, an array of doubles: the vector's place on each axis in standard
    deviations. All other columns stay; one of that name is replaced."""
    vector = unused_name(rows, "vector_to_whiten")
    scaled, mean = (model.axes / np.sqrt(model.variances)[:, None]).T, model.mean
    kept = rows.drop(whitened_column) if vector_column != whitened_column else rows

    @F.pandas_udf("array<double>")
    def place(values: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(values), 4096):
            out += list((np.stack(values.iloc[at : at + 4096].to_numpy()).astype(np.float64) - mean) @ scaled)
        return pd.Series(out, index=values.index, dtype=object)

    return kept.withColumn(vector, F.col(quoted(vector_column))).withColumn(whitened_column, place(F.col(vector))).drop(vector)


def identity_error(whitened: DataFrame, whitened_column: str = "whitened") -> float:
    """The largest entry by which the measured covariance of whitened vectors differs from the
    identity; 0 without vectors or axes."""
    found = moments(whitened.select(quoted(whitened_column)))[2]
    return float(np.abs(found - np.eye(len(found))).max()) if found.size else 0.0
