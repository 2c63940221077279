"""Column expressions shared by the operators; all run inside Spark's JVM."""

from flowlens.functions.hashing import key_bucket
from flowlens.functions.labels import binary_target, is_benign, normalize_label
from flowlens.functions.numeric import is_finite, is_nan_safe, zero_if_not_finite

__all__ = [
    "binary_target",
    "is_benign",
    "is_finite",
    "is_nan_safe",
    "key_bucket",
    "normalize_label",
    "zero_if_not_finite",
]
