"""Splits, samples, feature selection and assembly."""

import math

from pyspark.sql import functions as F

from flowlens.functions.hashing import key_bucket
from flowlens.operators import features
from flowlens.plans import reporting
from flowlens.schema import FEATURE_COLUMNS


def test_keyed_split_does_not_depend_on_partitioning(spark, medium):
    one = reporting.keyed_split(spark, medium).coalesce(1)
    many = reporting.keyed_split(spark, medium).repartition(7)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_bucket_is_md5_prefix(spark):
    import hashlib

    df = spark.createDataFrame([(i,) for i in (0, 1, 42, 123456789012)], "flow_id long")
    got = [r.b for r in df.select(key_bucket("split:42:", "flow_id").alias("b")).collect()]
    want = [int(hashlib.md5(f"split:42:{i}".encode()).hexdigest()[:8], 16) % 10000 for i in (0, 1, 42, 123456789012)]
    assert got == want


def test_random_split_sizes(spark, medium):
    tagged = reporting.random_split(spark, medium)
    n = tagged.count()
    test = tagged.where("split = 'test'").count()
    assert tagged.select("flow_id").distinct().count() == n
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_keyed_samples_nest(spark, medium):
    small = set(r.flow_id for r in reporting.keyed_sample(spark, medium, 0.25).collect())
    large = set(r.flow_id for r in reporting.keyed_sample(spark, medium, 0.5).collect())
    assert small <= large
    assert reporting.keyed_sample(spark, medium, 1.0).count() == reporting.cleaned_flows(spark, medium).count()


def test_bernoulli_sample_size(spark, medium):
    n = reporting.cleaned_flows(spark, medium).count()
    for f in (0.25, 0.5):
        kept = reporting.bernoulli_sample(spark, medium, f)
        k = kept.count()
        assert kept.distinct().count() == k
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert reporting.bernoulli_sample(spark, medium, 1.0).count() == n


def test_binary_label_rule(spark):
    df = spark.createDataFrame([("BENIGN",), ("benign",), ("",), (None,), ("BENIGN -",)], "label string")
    assert [r.binary_label for r in features.binary_labels(df).collect()] == [0.0, 1.0, 1.0, 1.0, 1.0]


def test_added_column_never_becomes_a_feature(spark, small):
    flows = reporting.cleaned_flows(spark, small).withColumn("extra", F.lit(1))
    selected = features.select_features(features.binary_labels(flows))
    assert selected.columns == list(FEATURE_COLUMNS) + ["binary_label"]


def test_assembled_features_are_complete(spark, odd):
    arrays = reporting.assemble_features(spark, odd)
    rows = arrays.collect()
    assert rows and all(len(r.features) == 22 and all(math.isfinite(v) for v in r.features) for r in rows)


def test_training_partitions_stay_small_however_many_rows(spark, monkeypatch):
    monkeypatch.setattr(features, "PARTITION_ROWS", 500)
    rows = spark.range(10_000).withColumnRenamed("id", "flow_id").coalesce(4)
    parts = features.spread(rows).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 20 and sum(r["count"] for r in parts) == 10_000 and max(r["count"] for r in parts) < 650
    assert features.spread(rows, rows=1_000).rdd.getNumPartitions() == 4  # as many as cores: left as it is
