"""Drift, thresholds, nearest runs, unusual, unseen and named attacks, file summaries."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import  distribution, summaries
from flowlens.operators.features import complete_rows
from flowlens.operators.model import ForestSettings, load_model, save_model
from flowlens.plans.common import cleaned_flows

QUICK = ForestSettings(num_trees=5, max_depth=6)


def test_running_totals_cross_ranges(spark):
    draw = np.random.default_rng(1)
    rows = sorted({(g, int(v)) for g, v in zip("aab" * 300, draw.integers(0, 5000, 900))})
    rows = [(g, float(v), i % 7) for i, (g, v) in enumerate(rows)]
    found = distribution.running_totals(spark.createDataFrame(rows, "g string, v double, n long").repartition(5), "g", "v", ["n"])
    assert found.select(F.col("v")).count() == len(rows)
    for g, v, n, upto, whole in found.collect():
        assert upto == sum(r[2] for r in rows if r[0] == g and r[1] <= v)
        assert whole == sum(r[2] for r in rows if r[0] == g)


def slow_distance(a, b):
    a, b = ([x for x in side if x is not None and not math.isnan(x)] for side in (a, b))
    if not a or not b:
        return len(a), len(b), None
    gaps = (abs(sum(y <= x for y in a) / len(a) - sum(y <= x for y in b) / len(b)) for x in (*a, *b))
    return len(a), len(b), max(gaps)


def test_drift_equals_brute_force(spark):
    inf, nan = math.inf, math.nan
    known = [(1.0, 2, None), (1.0, 2, None), (0.0, None, None), (inf, 5, None), (nan, 7, None), (-inf, 7, None), (None, 9, None)]
    arrived = [(1.0, 3, 1.0), (-0.0, 3, nan), (inf, 3, None), (inf, 2, 2.0)]
    schema, names = "a double, b long, c double", ["a", "b", "c"]
    found = distribution.feature_drift(spark.createDataFrame(known, schema), spark.createDataFrame(arrived, schema), names)
    want = {c: slow_distance([r[i] for r in known], [r[i] for r in arrived]) for i, c in enumerate(names)}
    assert {r[0]: pytest.approx(tuple(r[1:])) for r in found.collect()} == want
    same = distribution.feature_drift(spark.createDataFrame(known, schema), spark.createDataFrame(known * 2, schema), ["a", "b"])
    assert {r.distance for r in same.collect()} == {0.0}


def test_latest_event_before_each_time(spark):
    draw = np.random.default_rng(2)
    times = [int(t) for t in draw.integers(0, 200, 150)]
    events = [(int(t), i) for i, t in enumerate(draw.integers(20, 220, 60))]
    found = distribution.latest_before(
        spark.createDataFrame([(t,) for t in times], "t long"), spark.createDataFrame(events, "at long, id long"), "t", "at", "id"
    )
    want = {t: max(((a, i) for a, i in events if a <= t), default=(None, None)) for t in times}
    assert {r.t: (r["at"], r["id"]) for r in found.collect()} == want
