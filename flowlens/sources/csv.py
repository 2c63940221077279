"""Headed CSV capture files.

Each file is read by itself, because capture tools write slightly different
headers and number formats per file; columns are then aligned by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def trim_headers(names: Sequence[str]) -> list[str]:
    """Column names without outer white space."""
    return [n.strip() for n in names]


def dedupe_headers(names: Sequence[str]) -> list[str]:
    """Keep the first use of a name; later uses get '_2', '_3', ... until unique.

    Names compare ignoring case, as Spark resolves columns.  The suffix is
    advanced past names already taken, so 'a, a, a_2' becomes 'a, a_2, a_2_2'.
    """
    taken: set[str] = set()
    out: list[str] = []
    for name in names:
        candidate = name
        if candidate.lower() in taken:
            k = 2
            while f"{name}_{k}".lower() in taken:
                k += 1
            candidate = f"{name}_{k}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def clean_column_names(names: Sequence[str]) -> list[str]:
    """Trimmed, then de-duplicated ignoring case."""
    return dedupe_headers(trim_headers(names))


def tag_source(df: DataFrame, name: str | None = None, col: str = "capture_file") -> DataFrame:
    """Add the capture file's base name; taken from the file metadata when not given."""
    value = F.lit(name) if name is not None else F.col("_metadata.file_name")
    return df.withColumn(col, value)


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; duplicates kept, a missing column is an error."""
    frames = list(dfs)
    if not frames:
        raise ValueError("union_sources needs at least one DataFrame")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def scan_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType | None = None,
    source_col: str = "capture_file",
) -> DataFrame:
    """Read headed CSV files, one at a time, into one DataFrame.

    With a schema, every file is read with it (no inference pass, so each file
    is scanned once).  A file whose header has the schema's names, ignoring
    case, is matched by name, whatever their order; other headers are matched by
    position and must then be alike in all such files.  Without a schema, types are inferred per file, names are
    trimmed and de-duplicated, and the files are aligned by name; an integer
    column meeting a double column widens to double.
    """
    frames, by_position = [], {}
    for path in paths:
        reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
        if schema is not None:
            header = clean_column_names(spark.read.option("header", True).csv(path).columns)
            fields = {f.name.lower(): f for f in schema.fields}
            found = [name.lower() for name in header]
            if set(found) == set(fields):
                df = reader.schema(T.StructType([fields[name] for name in found])).csv(path).select(schema.fieldNames())
            else:
                by_position[tuple(found)] = path
                if len(by_position) > 1 or len(found) != len(fields):
                    raise ValueError(f"the columns of {', '.join(by_position.values())} can't be matched with the schema")
                df = reader.schema(schema).csv(path)
        else:
            df = reader.option("inferSchema", True).csv(path)
            df = df.toDF(*clean_column_names(df.columns))
        base = path.rstrip("/").rsplit("/", 1)[-1]
        frames.append(tag_source(df, base, source_col))
    if schema is not None:
        return union_sources(frames)
    return _union_widening(frames)


def _union_widening(frames: list[DataFrame]) -> DataFrame:
    """unionByName after casting each column to a common numeric type where needed."""
    order = {T.IntegerType: 0, T.LongType: 1, T.DoubleType: 2}
    widest: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            cur = widest.get(f.name)
            if cur is None or (type(f.dataType) in order and type(cur) in order and order[type(f.dataType)] > order[type(cur)]):
                widest[f.name] = f.dataType
    cast = [df.select([F.col(f"`{c}`").cast(widest[c]).alias(c) for c in df.columns]) for df in frames]
    return union_sources(cast)
