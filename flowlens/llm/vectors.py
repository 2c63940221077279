"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def finite_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and holds neither nulls nor NaN nor infinities, as doubles."""
    vector = F.col(vector_col).cast("array<double>")
    return df.withColumn(vector_col, vector).where(F.col(vector_col).isNotNull() & F.forall(vector_col, _finite))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    flat, sizes = vectors.flatten().to_numpy(zero_copy_only=False), np.diff(vectors.offsets.to_numpy())
    width = int(sizes.max(initial=0))
    if len(flat) == len(sizes) * width:
        return flat.reshape(len(sizes), width)
    found = np.zeros((len(sizes), width))
    found[np.arange(width) < sizes[:, None]] = flat
    return found


def widened(rows: np.ndarray, width: int) -> np.ndarray:
    """``rows`` with zeros up to ``width`` columns."""
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))
