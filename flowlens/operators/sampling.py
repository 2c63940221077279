"""Train/test splits and samples.

Keyed variants hash a salt and the flow id, so membership never depends on
partitioning, ordering or the run.  Random variants use Spark's seeded
generators, which are reproducible only for the same partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.hashing import BUCKETS, key_bucket
from flowlens.schema import FLOW_ID


def split_salt(seed: int) -> str:
    """Hash salt of the keyed train/test split."""
    return f"split:{seed}:"


def sample_salt(seed: int) -> str:
    """Hash salt of the keyed sample; differs from the split's, so samples keep test rows."""
    return f"sample:{seed}:"


def keyed_split_column(key: str = FLOW_ID, test_fraction: float = 0.2, seed: int = 42):
    """'test' when the key's split bucket lies in the top ``test_fraction`` of buckets, else 'train'."""
    threshold = int(round((1.0 - test_fraction) * BUCKETS))
    return F.when(key_bucket(split_salt(seed), key) >= F.lit(threshold), F.lit("test")).otherwise(F.lit("train"))


def keyed_split(df: DataFrame, key: str = FLOW_ID, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add a 'split' column from the key's hash bucket."""
    return df.withColumn("split", keyed_split_column(key, test_fraction, seed))


def random_split_column(weights: tuple[float, float] = (0.8, 0.2), seed: int = 42):
    """'train' with probability weights[0] / sum(weights), else 'test'; one draw per row."""
    share = weights[0] / (weights[0] + weights[1])
    return F.when(F.rand(seed) < F.lit(share), F.lit("train")).otherwise(F.lit("test"))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """Add a 'split' column by an unstratified Bernoulli draw; every row is in exactly one part."""
    return df.withColumn("split", random_split_column(weights, seed))


def train_test_split(
    df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Training and test parts: by key hash when ``key`` is given, else by Spark's randomSplit."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed=seed)
        return train, test
    tagged = keyed_split(df, key, weights[1] / (weights[0] + weights[1]), seed)
    return tagged.where("split = 'train'").drop("split"), tagged.where("split = 'test'").drop("split")


def keyed_sample(df: DataFrame, fraction: float, key: str = FLOW_ID, seed: int = 42) -> DataFrame:
    """Rows whose sample bucket lies below ``fraction`` of the buckets; a smaller fraction keeps a subset."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    if fraction >= 1.0:
        return df
    # In decimals: 0.07 * 10000 is a little over 700 in binary floating point.
    return df.where(key_bucket(sample_salt(seed), key) < F.lit(Decimal(str(fraction)) * BUCKETS))


def sample_fraction(df: DataFrame, fraction: float, seed: int = 42, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement; 1.0 returns the input unchanged."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    if key is not None:
        return keyed_sample(df, fraction, key, seed)
    if fraction >= 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
