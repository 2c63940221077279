"""Parquet tables: the flow tables, the cleaned table and the stream store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    """Path of the table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A lazy scan; filters and column selections reach the Parquet reader."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from a folder of ``<name>.parquet`` tables."""
    return scan_parquet(spark, table_path(tables_dir, name))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write an unpartitioned Parquet table at a new path (or append with ``mode='append'``).

    Nothing existing is removed: jobs replace a table by writing a new
    version under a fresh folder of the shared folder.
    """
    df.write.mode(mode).parquet(path)
    return path


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored in a table's Parquet footers; messages are decoded against it."""
    return spark.read.parquet(path).schema
