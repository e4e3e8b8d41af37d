"""Vectors as rows of one matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halflife.llm.columns import quoted


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str, *more: Column) -> DataFrame:
    """(id, vector) and ``more`` columns of the rows whose vectors can be compared with one another.

    Left out are rows without an id, vectors that are null, empty, all zero or hold a
    null, infinite or not-a-number component, and those of another length than most.
    """
    vectors = rows.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(vector_column)).alias("vector"), *more)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return vectors.where(F.size("vector") == (usual.length if usual else 0))


def sample_matrix(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` distinct vectors as a matrix, chosen by a hash: the same every time."""
    total = vectors.count()
    share = min(1.0, 2 * most / max(1, total))
    chosen = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(1_000_000 * share) + 1)
    table = chosen.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(most).toArrow()
    return matrix(table["vector"])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column without nulls, all of one length, as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
