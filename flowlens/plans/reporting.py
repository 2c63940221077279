"""Traffic reports and model-input views over the cleaned flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import features, report
from flowlens.operators import sampling
from flowlens.plans.common import cleaned_flows, with_cleaned
from flowlens.schema import BINARY_LABEL, FEATURE_COLUMNS, FLOW_ID

_BINARY_SQL = "CASE WHEN label = 'BENIGN' THEN 0.0 ELSE 1.0 END"


def label_distribution(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The k most frequent cleaned labels."""
    return report.label_distribution(cleaned_flows(spark, tables_dir), k)


LABEL_DISTRIBUTION_SQL = with_cleaned(
    "SELECT label, count(*) AS count FROM cleaned GROUP BY label ORDER BY count DESC, label LIMIT 30"
)


def per_source_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per capture file and cleaned label."""
    return report.per_source_label_counts(cleaned_flows(spark, tables_dir))


PER_SOURCE_LABEL_COUNTS_SQL = with_cleaned(
    "SELECT capture_file, label, count(*) AS count FROM cleaned GROUP BY capture_file, label"
)


def traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of totals and shares."""
    return report.traffic_summary(cleaned_flows(spark, tables_dir))


TRAFFIC_SUMMARY_SQL = with_cleaned(
    "SELECT count(*) AS total_flows, count(*) FILTER (WHERE label = 'BENIGN') AS benign_count, "
    "count(*) FILTER (WHERE label <> 'BENIGN') AS attack_count, 22 AS feature_count, "
    "100.0 * count(*) FILTER (WHERE label = 'BENIGN') / nullif(count(*), 0) AS benign_pct, "
    "100.0 * count(*) FILTER (WHERE label <> 'BENIGN') / nullif(count(*), 0) AS attack_pct FROM cleaned"
)


def benign_vs_attack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benign and attack counts, always two rows."""
    return report.benign_vs_attack(cleaned_flows(spark, tables_dir))


BENIGN_VS_ATTACK_SQL = with_cleaned(
    "SELECT 'Benign' AS traffic_class, count(*) FILTER (WHERE label = 'BENIGN') AS count FROM cleaned "
    "UNION ALL SELECT 'Attack', count(*) FILTER (WHERE label <> 'BENIGN') FROM cleaned"
)


def attack_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack labels with counts and their share of all attacks."""
    return report.attack_distribution(cleaned_flows(spark, tables_dir))


ATTACK_DISTRIBUTION_SQL = with_cleaned(
    "SELECT label, count(*) AS count, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percentage "
    "FROM cleaned WHERE label <> 'BENIGN' GROUP BY label ORDER BY count DESC, label"
)


def attack_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows labelled as attacks with file, port and label."""
    return report.attack_flow_rows(cleaned_flows(spark, tables_dir))


ATTACK_FLOWS_SQL = with_cleaned(
    "SELECT flow_id, capture_file, destination_port, label FROM cleaned WHERE label <> 'BENIGN'"
)


def binary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned flow with its binary target."""
    return features.binary_labels(cleaned_flows(spark, tables_dir)).select(FLOW_ID, BINARY_LABEL)


BINARY_LABELS_SQL = with_cleaned(f"SELECT flow_id, {_BINARY_SQL} AS binary_label FROM cleaned")


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per binary class."""
    return features.class_balance(features.binary_labels(cleaned_flows(spark, tables_dir)))


CLASS_BALANCE_SQL = with_cleaned(
    f"SELECT {_BINARY_SQL} AS binary_label, count(*) AS count FROM cleaned GROUP BY 1 ORDER BY 1"
)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 22 features in table order, then the binary target."""
    return features.select_features(features.binary_labels(cleaned_flows(spark, tables_dir)))


SELECT_FEATURES_SQL = with_cleaned(f"SELECT {', '.join(FEATURE_COLUMNS)}, {_BINARY_SQL} AS binary_label FROM cleaned")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow id, the 22 features as one array of doubles, and the binary target."""
    return features.feature_arrays(features.binary_labels(cleaned_flows(spark, tables_dir)))


def _complete_sql() -> str:
    from flowlens.schema import FEATURE_TYPES, is_integral

    conds = []
    for name, dtype in FEATURE_TYPES:
        conds.append(f"{name} IS NOT NULL" if is_integral(dtype) else f"{name} IS NOT NULL AND NOT isnan({name})")
    return " AND ".join(conds)


ASSEMBLE_FEATURES_SQL = with_cleaned(
    "SELECT flow_id, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS)
    + f"] AS features, {_BINARY_SQL} AS binary_label FROM cleaned WHERE {_complete_sql()}"
)


def keyed_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Each cleaned flow with 'train' or 'test' from its keyed hash bucket."""
    return sampling.keyed_split(cleaned_flows(spark, tables_dir), seed=seed).select(FLOW_ID, "split")


def _bucket_sql(salt: str) -> str:
    return f"(CAST(concat('0x', substr(md5(concat('{salt}', CAST(flow_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10000)"


KEYED_SPLIT_SQL = with_cleaned(
    f"SELECT flow_id, CASE WHEN {_bucket_sql('split:42:')} >= 8000 THEN 'test' ELSE 'train' END AS split FROM cleaned"
)


def random_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Each cleaned flow with an unstratified random 'train' (about 80%) or 'test' tag."""
    return sampling.random_split(cleaned_flows(spark, tables_dir), (0.8, 0.2), seed).select(FLOW_ID, "split")


def keyed_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Flow ids kept by the keyed sample at ``fraction``."""
    return sampling.keyed_sample(cleaned_flows(spark, tables_dir), fraction, seed=seed).select(FLOW_ID)


KEYED_SAMPLE_SQL = with_cleaned(f"SELECT flow_id FROM cleaned WHERE {_bucket_sql('sample:42:')} < 2500")


def bernoulli_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Flow ids of a Bernoulli sample without replacement at ``fraction``."""
    return sampling.sample_fraction(cleaned_flows(spark, tables_dir), fraction, seed).select(FLOW_ID)
