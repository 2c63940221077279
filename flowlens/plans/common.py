"""Table access shared by the jobs, and SQL fragments for the check queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.clean import clean_flows
from flowlens.schema import FEATURE_COLUMNS, RATE_COLUMNS
from flowlens.sources.tables import read_table

FLOW_RECORDS = "flow_records"
CAPTURE_LINES = "capture_lines"
FLOW_MESSAGES = "flow_messages"
FLOW_SCORES = "flow_scores"
TRAINING_RUNS = "training_runs"


def raw_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """flow_records as stored, before any cleaning."""
    return read_table(spark, tables_dir, FLOW_RECORDS)


def cleaned_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """flow_records cleaned on the fly; fuses into the scan."""
    return clean_flows(raw_flows(spark, tables_dir))


# DuckDB: the label spelling rule and the cleaned flow table.
NORMALIZED_LABEL_SQL = (
    "trim(regexp_replace(regexp_replace(label, '[^\\x00-\\x7F]+', ' - ', 'g'), "
    "'[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ')"
)


def _cleaned_select() -> str:
    cols = ["flow_id", "capture_file"]
    for name in FEATURE_COLUMNS:
        if name in RATE_COLUMNS:
            cols.append(f"CASE WHEN isfinite({name}) THEN CAST({name} AS DOUBLE) ELSE 0.0 END AS {name}")
        else:
            cols.append(name)
    cols.append(f"{NORMALIZED_LABEL_SQL} AS label")
    return "SELECT " + ", ".join(cols) + " FROM flow_records WHERE label IS NOT NULL"


CLEANED_FLOWS_SQL = _cleaned_select()


def with_cleaned(body: str) -> str:
    """Prefix a query over ``cleaned`` with the cleaned-flows CTE."""
    return f"WITH cleaned AS ({CLEANED_FLOWS_SQL})\n{body}"
