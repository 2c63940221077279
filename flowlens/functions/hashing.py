"""Keyed hash buckets, for splits and samples that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def key_bucket(salt: str, key: Column | str, buckets: int = BUCKETS) -> Column:
    """First 8 hex digits of md5(salt || key) as an unsigned number, modulo ``buckets``.

    The key is rendered as decimal text, so the bucket of a flow is the same
    in every run, engine and partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), k.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head % F.lit(buckets)
