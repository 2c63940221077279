"""Cleaning typed flow rows into the unified table.

Cleaning is a projection and a filter, so it fuses into the scan of the raw
table: one pass, no shuffle, with the label filter pushed to the reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.labels import normalize_label
from flowlens.functions.numeric import zero_if_not_finite
from flowlens.schema import CAPTURE_FILE, FLOW_ID, LABEL, RATE_COLUMNS


def normalize_labels(df: DataFrame, col: str = LABEL) -> DataFrame:
    """Replace the label by its normalised spelling (see :func:`normalize_label`)."""
    return df.withColumn(col, normalize_label(col))


def label_changes(df: DataFrame, col: str = LABEL, key: str = FLOW_ID) -> DataFrame:
    """Every row with its label as stored and as normalised; nothing dropped."""
    return df.select(key, F.col(col).alias(f"raw_{col}"), normalize_label(col).alias(col))


def null_infinite(df: DataFrame, cols: Sequence[str] = RATE_COLUMNS) -> DataFrame:
    """Cast the columns to double and turn +/-infinity into null."""
    inf = float("inf")
    return df.withColumns(
        {c: F.when(F.col(c).cast("double").isin(inf, -inf), F.lit(None)).otherwise(F.col(c).cast("double")) for c in cols}
    )


def fill_missing(df: DataFrame, cols: Sequence[str] = RATE_COLUMNS, value: float = 0.0) -> DataFrame:
    """Replace null and NaN by ``value`` in the listed columns only."""
    return df.fillna(value, subset=list(cols))


def repair_rates(df: DataFrame, cols: Sequence[str] = RATE_COLUMNS) -> DataFrame:
    """Rates as doubles with +/-infinity, NaN and null replaced by 0.0; other columns untouched."""
    return df.withColumns({c: zero_if_not_finite(c) for c in cols})


def drop_unlabeled(df: DataFrame, col: str = LABEL) -> DataFrame:
    """Drop rows whose label is null; empty and blank labels stay."""
    return df.where(F.col(col).isNotNull())


def clean_flows(df: DataFrame, label: str = LABEL, rates: Sequence[str] = RATE_COLUMNS) -> DataFrame:
    """The unified, cleaned flow table: labelled rows, normalised labels, finite rates.

    Columns keep their order and types; repeated content under another flow id
    is kept.
    """
    return repair_rates(normalize_labels(drop_unlabeled(df, label), label), rates)


def header_names(
    lines: DataFrame,
    file_col: str = CAPTURE_FILE,
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """How each capture file's raw header fields map to cleaned column names.

    Identical raw names first get their 0-based position appended (as Spark's
    CSV reader does); names are then trimmed, and a name equal, ignoring case,
    to one at an earlier position gets the smallest free suffix '_2', '_3', ...
    The work is array functions on one header row per file.
    """
    ws = "[ \\t\\n\\x0B\\f\\r]"
    headers = (
        lines.where(F.col(line_no_col) == 0)
        .select(file_col, line_col)
        .dropDuplicates([file_col])
        .select(file_col, F.split(F.col(line_col), ",", -1).alias("raw"))
    )
    positioned = F.expr(
        "transform(raw, (n, i) -> CASE WHEN size(filter(raw, m -> m = n)) > 1 "
        "THEN concat(n, CAST(i AS STRING)) ELSE n END)"
    )
    trimmed = F.transform(positioned, lambda n: F.regexp_replace(n, f"^{ws}+|{ws}+$", ""))
    unique = F.expr(
        "aggregate(trimmed, CAST(array() AS ARRAY<STRING>), (acc, n) -> concat(acc, array("
        "CASE WHEN array_contains(transform(acc, x -> lower(x)), lower(n)) THEN concat(n, '_', CAST(element_at("
        "filter(sequence(2, size(acc) + 2), k -> NOT array_contains(transform(acc, x -> lower(x)), "
        "lower(concat(n, '_', CAST(k AS STRING))))), 1) AS STRING)) ELSE n END)))"
    )
    return (
        headers.withColumn("trimmed", trimmed)
        .select(file_col, F.posexplode(F.arrays_zip(F.col("raw").alias("raw_name"), unique.alias("column_name"))))
        .select(
            file_col,
            F.col("pos").cast("int").alias("position"),
            F.col("col.raw_name").alias("raw_name"),
            F.col("col.column_name").alias("column_name"),
        )
    )
