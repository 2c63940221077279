"""Small summaries of every feature per capture file that combine without rereading flows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.schema import CAPTURE_FILE, FEATURE_COLUMNS

#: Sizes of the sketches: about 1 % error on distinct values, 0.4 % in rank on quantiles.
DISTINCT_LOG_SIZE, QUANTILE_SIZE = 14, 1_000


def summarize_files(flows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, file: str = CAPTURE_FILE) -> DataFrame:
    """One row per capture file and feature: count, lowest and highest value, and two mergeable sketches.

    Nulls and NaN don't count, and 0.0 equals -0.0.  A file's summary depends on its own flows
    alone, so summaries of new files can be appended to a stored table.
    """
    pairs = [F.struct(F.lit(c).alias("feature"), (F.col(c).cast("double") + F.lit(0.0)).alias("value")) for c in features]
    values = flows.select(file, F.explode(F.array(*pairs)).alias("v")).select(file, "v.feature", F.when(~F.isnan("v.value"), F.col("v.value")).alias("value"))
    return values.groupBy(file, "feature").agg(
        F.count("value").alias("value_count"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
        F.hll_sketch_agg(F.col("value").cast("string"), DISTINCT_LOG_SIZE).alias("distinct_sketch"),
        F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("quantile_sketch"),
    )


def combine_summaries(summaries: DataFrame, by: Sequence[str] = ("feature",)) -> DataFrame:
    """The summaries of several files as one, from their sketches alone."""
    return summaries.groupBy(*by).agg(
        F.sum("value_count").alias("value_count"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
        F.hll_union_agg("distinct_sketch").alias("distinct_sketch"), F.kll_merge_agg_double("quantile_sketch", QUANTILE_SIZE).alias("quantile_sketch"),
    )


def describe(summaries: DataFrame, *keep: str) -> DataFrame:
    """Readable figures: counts, range, distinct values, median and 95th percentile."""
    quantile = lambda q: F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("quantile_sketch", F.lit(q)))
    return summaries.select(
        *keep, "value_count", "lowest", "highest", F.hll_sketch_estimate("distinct_sketch").alias("distinct_values"),
        quantile(0.5).alias("median"), quantile(0.95).alias("p95"),
    )
