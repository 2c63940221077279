"""Typed flow rows from the raw text lines of capture files.

Capture files share one header layout: the 22 features in table order, then
the label.  Data lines are parsed with an explicit schema, so a file that
writes the rate columns as whole numbers parses like the others and no
per-file type inference is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.clean import header_names
from flowlens.schema import CAPTURE_FILE, FEATURE_TYPES, LABEL

CSV_OPTIONS = {"nanValue": "NaN", "positiveInf": "Infinity", "negativeInf": "-Infinity", "mode": "PERMISSIVE"}


class HeaderMismatch(ValueError):
    """A capture file's header does not have the expected number of fields."""


def capture_schema_ddl(label: str = LABEL) -> str:
    """DDL of a capture data line: the 22 features in table order, then the label as text."""
    fields = [f"{name} {dtype.simpleString()}" for name, dtype in FEATURE_TYPES]
    return ", ".join(fields + [f"{label} string"])


def check_headers(lines: DataFrame, width: int = len(FEATURE_TYPES) + 1, file_col: str = CAPTURE_FILE) -> None:
    """Raise unless every file's header has ``width`` fields with the same names, position by position.

    Cells are mapped to columns by position, so a file that orders its
    columns differently must not pass.  Names compare after cleaning,
    ignoring case.  Both checks are aggregates over the header rows only.
    """
    names = header_names(lines, file_col)
    widths = names.groupBy(file_col).agg(F.count(F.lit(1)).alias("n"))
    bad = widths.where(F.col("n") != F.lit(width)).limit(5).collect()
    if bad:
        raise HeaderMismatch(", ".join(f"{r[file_col]} has {r['n']} fields" for r in bad) + f"; expected {width}")
    spellings = names.groupBy("position").agg(F.collect_set(F.lower("column_name")).alias("names"))
    mixed = spellings.where(F.size("names") > 1).orderBy("position").limit(5).collect()
    if mixed:
        raise HeaderMismatch("; ".join(f"position {r['position']} is named {sorted(r['names'])}" for r in mixed))


def capture_rows(lines: DataFrame, file_col: str = CAPTURE_FILE, line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """One typed row per data line: file, line number, the 22 features and the raw label.

    Empty cells are null; 'NaN', 'Infinity' and '-Infinity' are read as such;
    a cell that does not parse as its column's type is null by itself.
    """
    data = lines.where(F.col(line_no_col) > 0)
    parsed = data.select(file_col, line_no_col, F.from_csv(F.col(line_col), capture_schema_ddl(), CSV_OPTIONS).alias("_r"))
    return parsed.select(file_col, line_no_col, "_r.*")
