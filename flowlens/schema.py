"""Column names and types of the unified flow table.

The 22 model features are named explicitly, so a column added to a table
later never becomes a feature by accident.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The unified flow table, in stored order: key, source file, 22 features, label.
FLOW_ID = "flow_id"
CAPTURE_FILE = "capture_file"
LABEL = "label"
BINARY_LABEL = "binary_label"

# Feature columns with their Spark types, in table order.
FEATURE_TYPES: tuple[tuple[str, T.DataType], ...] = (
    ("destination_port", T.IntegerType()),
    ("flow_duration", T.LongType()),
    ("total_fwd_packets", T.IntegerType()),
    ("total_bwd_packets", T.IntegerType()),
    ("total_length_fwd_packets", T.LongType()),
    ("total_length_bwd_packets", T.LongType()),
    ("max_packet_length", T.IntegerType()),
    ("packet_length_mean", T.DoubleType()),
    ("packet_length_std", T.DoubleType()),
    ("packet_length_variance", T.DoubleType()),
    ("average_packet_size", T.DoubleType()),
    ("bwd_packet_length_max", T.IntegerType()),
    ("bwd_packet_length_mean", T.DoubleType()),
    ("bwd_packet_length_std", T.DoubleType()),
    ("avg_bwd_segment_size", T.DoubleType()),
    ("flow_bytes_per_s", T.DoubleType()),
    ("flow_packets_per_s", T.DoubleType()),
    ("subflow_fwd_bytes", T.LongType()),
    ("subflow_bwd_bytes", T.LongType()),
    ("init_win_bytes_forward", T.IntegerType()),
    ("fwd_header_length", T.LongType()),
    ("fwd_header_length_2", T.LongType()),
)
FEATURE_COLUMNS: tuple[str, ...] = tuple(name for name, _ in FEATURE_TYPES)

# The two rate columns that capture tools write as NaN or infinity on empty flows.
RATE_COLUMNS: tuple[str, ...] = ("flow_bytes_per_s", "flow_packets_per_s")

UNIFIED_SCHEMA = T.StructType(
    [T.StructField(FLOW_ID, T.LongType()), T.StructField(CAPTURE_FILE, T.StringType())]
    + [T.StructField(name, dtype) for name, dtype in FEATURE_TYPES]
    + [T.StructField(LABEL, T.StringType())]
)
UNIFIED_COLUMNS: tuple[str, ...] = tuple(UNIFIED_SCHEMA.fieldNames())

# The exact label text of normal traffic; everything else is an attack.
BENIGN = "BENIGN"

# Envelope fields that the replay adds to each message.
ROW_INDEX = "_dataset_row_index"
INGEST_TS = "_ingest_ts"
PROCESSING_TS = "_processing_ts"


def is_integral(dtype: T.DataType) -> bool:
    """True for Spark's integer types."""
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def feature_types(schema: T.StructType, features=FEATURE_COLUMNS) -> list[tuple[str, T.DataType]]:
    """(name, type) of the feature columns as they appear in ``schema``."""
    by_name = {f.name: f.dataType for f in schema.fields}
    return [(name, by_name[name]) for name in features]
