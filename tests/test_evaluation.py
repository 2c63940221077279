"""Metrics from confusion cells agree with hand arithmetic and with MLlib's evaluator."""

import pytest

from flowlens.operators import evaluate


def _pairs(spark, cells):
    rows = []
    for (a, p), n in cells.items():
        rows += [(float(a), float(p))] * n
    return spark.createDataFrame(rows, "label double, prediction double")


def _metrics(df):
    return {r.metric: r.value for r in evaluate.metrics_table(df).collect()}


def test_published_confusion_gives_published_metrics(spark):
    cells = spark.createDataFrame([(453591, 467, 726, 110376)], "tn long, fp long, fn long, tp long")
    row = evaluate.quality_metrics(cells).first()
    assert row.accuracy == pytest.approx(0.99788909, abs=5e-9)
    assert row.weighted_precision == pytest.approx(0.99788789, abs=5e-9)
    assert row.weighted_recall == pytest.approx(0.99788909, abs=5e-9)
    assert row.weighted_f1 == pytest.approx(0.99788816, abs=5e-9)


def test_empty_scores_give_zero(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    assert set(_metrics(empty).values()) == {0.0}
    rows = evaluate.confusion_matrix(empty).collect()
    assert [(r.actual_class, r.predicted_benign, r.predicted_attack) for r in rows] == [("BENIGN", 0, 0), ("ATTACK", 0, 0)]


def test_confusion_matrix_when_one_class_never_predicted(spark):
    rows = evaluate.confusion_matrix(_pairs(spark, {(0, 0): 3, (1, 0): 2})).collect()
    assert [(r.actual_class, r.predicted_benign, r.predicted_attack) for r in rows] == [("BENIGN", 3, 0), ("ATTACK", 2, 0)]


def test_repeated_score_rows_count_once(spark):
    # Made-up scores for the test: flow 1 appended twice.
    scores = spark.createDataFrame(
        [(1, "v", 1.0, 1.0), (1, "v", 1.0, 1.0), (2, "v", 0.0, 1.0), (3, "w", 0.0, 0.0)],
        "flow_id long, model_version string, label double, prediction double",
    )
    cells = evaluate.confusion_cells(evaluate.version_scores(scores, "v")).first()
    assert (cells.tn, cells.fp, cells.fn, cells.tp) == (0, 1, 0, 1)
    by_version = {r.model_version: r for r in evaluate.compare_model_versions(scores).collect()}
    assert by_version["v"].flows == 2 and by_version["v"].attack_precision == pytest.approx(0.5)
    assert by_version["w"].attack_recall == 0.0
