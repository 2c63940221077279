"""Model input: the binary target, feature selection and feature vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.labels import binary_target
from flowlens.functions.numeric import is_nan_safe
from flowlens.schema import BENIGN, BINARY_LABEL, FEATURE_COLUMNS, FLOW_ID, LABEL, feature_types

#: Rows of a training partition.  A forest of 50 trees keeps about 1 KB for each, which every pass reads.
PARTITION_ROWS = 250_000


def binary_labels(df: DataFrame, label: str = LABEL, benign: str = BENIGN, target: str = BINARY_LABEL) -> DataFrame:
    """Add the target: 0.0 for the exact benign label, 1.0 otherwise (null included).

    The target is not called 'label', because Spark resolves column names
    ignoring case and would replace a 'Label' column.
    """
    return df.withColumn(target, binary_target(label, benign))


def class_balance(df: DataFrame, target: str = BINARY_LABEL) -> DataFrame:
    """Rows per target class that occurs, by class (two rows at most, sorted in one partition)."""
    return df.groupBy(target).agg(F.count(F.lit(1)).alias("count")).coalesce(1).sortWithinPartitions(target)


def spread(df: DataFrame, key: str | None = FLOW_ID, rows: int | None = None) -> DataFrame:
    """Spread a table over all the session's cores, and over more partitions if it has many rows.

    A partition holds about ``PARTITION_ROWS`` rows at most, so a task's share does not
    grow with the table.  ``rows`` is the row count; without it the rows are counted.
    With a key, rows are hash-partitioned on it, so the result does not depend
    on the input's order; a table that already has enough partitions is
    returned as it is, with no shuffle.
    """
    rows = df.count() if rows is None else rows
    wanted = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // PARTITION_ROWS))
    if df.rdd.getNumPartitions() >= wanted:
        return df
    if key is not None and key in df.columns:
        return df.repartition(wanted, key)
    return df.repartition(wanted)


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """The table, computed once and kept on the executors' disks while the block reads it several times.

    Memory is left to what the block computes from it.  A table that is kept already stays so after the block.
    """
    if df.is_cached:
        yield df
        return
    df = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


def select_features(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, target: str = BINARY_LABEL) -> DataFrame:
    """The named features in table order, then the target; nothing else."""
    in_order = [c for c in df.columns if c in set(features)]
    return df.select(*in_order, target)


def complete_rows(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows with no null or NaN feature, which the assembler and the forest accept."""
    cond = F.lit(True)
    for name, dtype in feature_types(df.schema, features):
        cond = cond & F.col(name).isNotNull() & ~is_nan_safe(name, dtype)
    return df.where(cond)


def feature_assembler(features: Sequence[str] = FEATURE_COLUMNS, output: str = "features") -> VectorAssembler:
    """Packs the features, unscaled and in the given order, into one vector."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, target: str = BINARY_LABEL) -> DataFrame:
    """Key, feature vector and target for rows without null or NaN features."""
    complete = complete_rows(df, features)
    return feature_assembler(features).transform(complete).select(FLOW_ID, "features", target)


def feature_arrays(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, target: str = BINARY_LABEL) -> DataFrame:
    """As :func:`assemble_features`, with the vector shown as an array of doubles."""
    assembled = assemble_features(df, features, target)
    return assembled.select(FLOW_ID, vector_to_array("features").alias("features"), target)
