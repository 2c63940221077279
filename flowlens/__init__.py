"""flowlens: Spark-native jobs for labelled network-flow captures.

The library cleans raw flow captures into one unified table, replays that table
as JSON messages through a topic into a checkpointed Parquet store, prepares
model input, trains and evaluates a benign-versus-attack random forest, and
reports traffic mix, model quality and training cost.

Every operator is a function over Spark DataFrames; jobs in :mod:`flowlens.plans`
bind operators to stored tables.  Callers own the SparkSession.
"""

from flowlens.schema import BENIGN, FEATURE_COLUMNS, RATE_COLUMNS, UNIFIED_COLUMNS

__all__ = ["BENIGN", "FEATURE_COLUMNS", "RATE_COLUMNS", "UNIFIED_COLUMNS"]
