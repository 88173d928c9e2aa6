"""Embedding vectors as whole numbers, so that products and distances are exact and the same everywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components stay below this size, so that squared distances of up to 64 components fit 64 bits.
LARGEST = 2**28


def is_usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has ``dimensions`` components, none of them null, infinite or not a number."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & sound, F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; a component too large for exact products stops the job with a message."""

    def number(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) < LARGEST, scaled).otherwise(F.raise_error("a vector component is too large for exact products")).cast("int")

    return F.transform(vector, number)


def scaled(rows: DataFrame, vector_col: str, scale: int, dimensions: int) -> DataFrame:
    """The rows whose vector is usable, with the vector in whole numbers."""
    return rows.where(is_usable(F.col(vector_col), dimensions)).withColumn(vector_col, whole_numbers(F.col(vector_col), scale))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """A column of arrays of numbers as a matrix with one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers; floating point is used where it is exact."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if bound < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T
