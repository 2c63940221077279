"""Helpers shared by the corpus operators: stored intermediates, id ranges, shard files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import run_dir

#: Word separators: the space and the control characters tab to carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"

#: Ids drawn to place range boundaries, whatever the size of the table.
RANGE_SAMPLE = 20_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new Parquet folder in the shared folder and read back.

    Cuts the lineage, so that later passes don't repeat the work and a lost
    executor costs only a reread.  Nothing is removed: results may still read it.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keyed_by(docs: DataFrame, table: DataFrame, id_col: str) -> tuple[DataFrame, list[str]]:
    """``table`` with its columns renamed so that none clashes with one of ``docs``, and the new names."""
    prefix = "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in docs.columns), default=0))
    columns = [id_col, *(c for c in table.columns if c != id_col)]
    names = [f"{prefix}{c}" for c in columns]
    return table.select([F.col(c).alias(n) for c, n in zip(columns, names)]), names


def shuffle_parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def drawn(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """About ``size`` of the rows, or all if they are fewer: those whose id hashes low enough.

    The share is set from the row count, so no task sends more than its part.
    """
    rows = rows.where(F.col(id_col).isNotNull())
    share = size / max(size, rows.count())
    return rows if share == 1 else rows.where(F.xxhash64(id_col) < int(share * 2**64) - 2**63)


def range_bounds(ids: DataFrame, parts: int, sample: int = RANGE_SAMPLE) -> list[int]:
    """Upper bounds that cut a one-column table of ids into ``parts`` ranges of like size.

    The bounds depend on the ids alone and not on how the table is stored.
    """
    values = np.array(sorted(r[0] for r in drawn(ids, ids.columns[0], sample).collect()), dtype=np.int64)
    if len(values) == 0 or parts < 2:
        return []
    cuts = values[(np.arange(1, parts) * len(values)) // parts]
    return sorted({int(v) for v in cuts})


def range_of(col: Column, bounds: list[int]) -> Column:
    """The 0-based range of an id under ``range_bounds``."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.lit(np.array(bounds, dtype=np.int64)), lambda b: b <= col))


@contextmanager
def new_file(folder: str, name: str) -> Iterator:
    """A binary file written under a name of its own and moved to ``name`` when complete.

    A task that runs twice writes the same bytes under another temporary name,
    so readers of ``name`` never see half a file.
    """
    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    temporary = f"{root}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary) as out:
        yield out
    store.move(temporary, f"{root}/{name}")


def open_file(folder: str, name: str):
    """A random-access reader of a file written by ``new_file``."""
    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{root}/{name}")


def as_uri(path: str) -> str:
    """``path`` with a scheme; plain paths are files."""
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
