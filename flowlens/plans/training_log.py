"""Jobs over the log of training-time sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import sweep
from flowlens.plans.common import TRAINING_RUNS
from flowlens.sources.tables import read_table


def sweep_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged run: seconds, minutes and the increase over the next smaller size."""
    return sweep.sweep_report(read_table(spark, tables_dir, TRAINING_RUNS))


SWEEP_REPORT_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM training_runs) "
    "SELECT sweep_id, dataset_size, rows, round(training_time_seconds, 2) AS training_time_seconds, "
    "round(training_time_seconds / 60, 2) AS training_time_minutes, "
    "round(training_time_seconds - lag(training_time_seconds) OVER (PARTITION BY sweep_id ORDER BY rows, run_id), 2) "
    "AS increase_seconds FROM r"
)


def training_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per second of each successful logged run."""
    return sweep.training_throughput(read_table(spark, tables_dir, TRAINING_RUNS))


TRAINING_THROUGHPUT_SQL = (
    "SELECT DISTINCT run_id, sweep_id, cluster, dataset_size, rows / training_time_seconds AS rows_per_second "
    "FROM training_runs WHERE training_time_seconds IS NOT NULL"
)
