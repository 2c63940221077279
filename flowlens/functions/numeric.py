"""Finite-value tests and repairs for double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True when the value is neither null, NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & ~x.isin(INF, -INF)


def is_nan_safe(c: Column | str, dtype: T.DataType) -> Column:
    """isnan for floating columns; a constant false for the others."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.isnan(_col(c)), F.lit(False))
    return F.lit(False)


def zero_if_not_finite(c: Column | str) -> Column:
    """The value as a double, with null, NaN and +/-infinity replaced by 0.0."""
    x = _col(c).cast("double")
    return F.when(is_finite(x), x).otherwise(F.lit(0.0))
