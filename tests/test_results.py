"""Published result tables: complete, loadable and independent of the session's size."""

import hashlib

import duckdb
import pytest

from flowlens.functions.hashing import BUCKETS
from flowlens.operators import model, sampling
from flowlens.plans import modeling


@pytest.fixture(scope="module")
def saved(spark, small):
    return modeling.fit_keyed(spark, small, model.ForestSettings(num_trees=3, max_depth=3)).path


def test_forest_memory_is_the_same_in_every_session():
    forest = model.forest_pipeline().getStages()[-1]
    assert forest.getMaxMemoryInMB() == model.ForestSettings().max_memory_mb == 64


@pytest.mark.parametrize("fraction", [0.07, 0.14, 0.28])
def test_keyed_sample_keeps_exactly_the_buckets_below_the_fraction(spark, fraction):
    ids = spark.range(20_000).withColumnRenamed("id", "flow_id")
    kept = {r[0] for r in sampling.keyed_sample(ids, fraction).collect()}
    salt = sampling.sample_salt(42)
    limit = round(fraction * 100) * BUCKETS // 100

    def bucket(i: int) -> int:
        return int(hashlib.md5(f"{salt}{i}".encode()).hexdigest()[:8], 16) % BUCKETS

    assert kept == {i for i in range(20_000) if bucket(i) < limit}
