"""Vectors in Arrow batches, and exact inner products of whole numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT_DOUBLE = 2.0**53
_EXACT_LONG = 2.0**63


def finite(vector: Column) -> Column:
    """True for a vector that is neither null nor empty and holds only finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & whole, F.lit(False))


def of_usual_length(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the most frequent length (of equally frequent ones, the longest); others cannot be compared."""
    sizes = vectors.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.filter(F.size(vector) == (sizes["size"] if sizes else 0))


def usable_vectors(table: DataFrame) -> DataFrame:
    """The rows of ``table`` with an id and an ``embedding`` that is not null, empty or of an unusual length and holds only finite numbers."""
    return of_usual_length(table.filter(F.col("vec_id").isNotNull() & finite(F.col("embedding"))), "embedding")


def whole_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """The usable rows of ``table`` with ``vector`` instead of ``embedding``: each component times ``scale``, rounded down, as a double."""

    def down(x: Column) -> Column:
        scaled = x.cast("double") * scale
        # From 2^53 on, every double is a whole number.
        return F.when(F.abs(scaled) < _EXACT_DOUBLE, F.floor(scaled).cast("double")).otherwise(scaled)

    whole = usable_vectors(table).withColumn("vector", F.transform("embedding", down))
    return whole.select(F.col("vec_id").cast("long").alias("vec_id"), *(c for c in table.columns if c not in ("vec_id", "embedding", "vector")), "vector")


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column, all of one length, as rows of doubles."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1 if len(column) else 0)


def row_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``rows`` rows and a rest."""
    held, count = [], 0
    for batch in batches:
        for start in range(0, len(batch), rows):
            held.append(batch.slice(start, rows))
            count += len(held[-1])
            if count >= rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, count = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``one`` and ``other``, both whole numbers, as 64-bit integers.

    A product beyond 64 bits is cut to the largest or smallest such integer.
    """
    if not len(one) or not len(other):
        return np.zeros((len(one), len(other)), np.int64)
    most = np.abs(one).max() * np.abs(other).max() * one.shape[1]
    if most < _EXACT_DOUBLE:
        return (one @ other.T).astype(np.int64)
    if most < _EXACT_LONG:
        return one.astype(np.int64) @ other.astype(np.int64).T
    large = np.abs(one).max(axis=1), np.abs(other).max(axis=1)
    result = np.zeros((len(one), len(other)), np.int64)
    fits = large[0][:, None] * large[1] * one.shape[1] < _EXACT_LONG
    small = np.where(np.abs(one) < _EXACT_LONG, one, 0).astype(np.int64), np.where(np.abs(other) < _EXACT_LONG, other, 0).astype(np.int64)
    result[fits] = (small[0] @ small[1].T)[fits]
    for row, column in np.argwhere(~fits).tolist():
        exact = sum(int(a) * int(b) for a, b in zip(one[row], other[column]))
        result[row, column] = min(max(exact, -(1 << 63)), (1 << 63) - 1)
    return result
