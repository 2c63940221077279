"""Model quality from scored flows.

Every metric follows from the four confusion cells, so predictions are
aggregated once (a global aggregation with map-side partial counts) and the
metrics are arithmetic on that single row.  With attack (1.0) as positive:
for class c, P = n[c,c] / predicted(c), R = n[c,c] / actual(c),
F = 2PR / (P + R) and weight w = actual(c) / N; a zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.schema import FLOW_ID

DEFAULT_VERSION = "forest-2026.03b"
METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def version_scores(
    scores: DataFrame,
    version: str = DEFAULT_VERSION,
    key: str = FLOW_ID,
    version_col: str = "model_version",
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """One row per flow scored by ``version``; appended repeats of a flow count once."""
    return (
        scores.where(F.col(version_col) == F.lit(version))
        .select(key, label, prediction)
        .dropDuplicates([key])
    )


def _cell(label: str, prediction: str, actual: float, predicted: float) -> Column:
    return F.count_if((F.col(label) == F.lit(actual)) & (F.col(prediction) == F.lit(predicted)))


def cell_aggregates(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """Conditional counts of the four confusion cells, for one aggregation."""
    return [
        _cell(label, prediction, 0.0, 0.0).alias("tn"),
        _cell(label, prediction, 0.0, 1.0).alias("fp"),
        _cell(label, prediction, 1.0, 0.0).alias("fn"),
        _cell(label, prediction, 1.0, 1.0).alias("tp"),
    ]


def confusion_cells(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp with attack as positive; 0 when absent."""
    return pred.agg(*cell_aggregates(label, prediction))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(p * r * 2.0, p + r)


def metric_columns() -> dict[str, Column]:
    """Metric expressions over columns tn, fp, fn, tp."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    w0, w1 = _ratio(tn + fp, n), _ratio(fn + tp, n)
    return {
        "accuracy": _ratio(tn + tp, n),
        "weighted_precision": w0 * p0 + w1 * p1,
        "weighted_recall": w0 * r0 + w1 * r1,
        "weighted_f1": w0 * _f1(p0, r0) + w1 * _f1(p1, r1),
        "attack_precision": p1,
        "attack_recall": r1,
    }


def quality_metrics(cells: DataFrame) -> DataFrame:
    """Add every metric column to a frame of confusion cells."""
    return cells.withColumns(metric_columns())


def metric(pred: DataFrame, name: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with one metric: accuracy, weighted_precision, weighted_recall or weighted_f1."""
    return quality_metrics(confusion_cells(pred, label, prediction)).select(name)


def cells_from_counts(counts: DataFrame) -> DataFrame:
    """The four cells from (actual, predicted, count) rows; absent pairs give 0."""
    def cell(a: int, p: int) -> Column:
        hit = (F.col("actual") == F.lit(a)) & (F.col("predicted") == F.lit(p))
        return F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).cast("bigint")

    return counts.agg(cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))


def stack_metrics(cells: DataFrame) -> DataFrame:
    """(metric, value) rows for the four headline metrics of a one-row frame of cells, unrounded."""
    wide = quality_metrics(cells)
    pairs = ", ".join(f"'{m}', {m}" for m in METRICS)
    return wide.select(F.expr(f"stack({len(METRICS)}, {pairs}) AS (metric, value)"))


def round_metrics(metrics: DataFrame) -> DataFrame:
    """Values to 4 decimals, with percent to 2 (halves away from zero), both from the unrounded value."""
    return metrics.select("metric", F.round("value", 4).alias("value"), F.round(F.col("value") * 100.0, 2).alias("percent"))


def metrics_table(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(metric, value) rows for the four headline metrics, unrounded."""
    return stack_metrics(confusion_cells(pred, label, prediction))


def metrics_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Headline metrics to 4 decimals, with percent to 2 (halves away from zero)."""
    return round_metrics(metrics_table(pred, label, prediction))


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Count per occurring (actual, predicted) pair, ordered.

    The grouped result has at most a handful of rows, so it is sorted inside
    one partition; a global sort would sample, and so recompute, the
    predictions first.
    """
    return (
        pred.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted"))
        .agg(F.count(F.lit(1)).alias("count"))
        .coalesce(1)
        .sortWithinPartitions("actual", "predicted")
    )


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Always two rows, BENIGN and ATTACK actuals, with zero-filled predicted counts."""
    return confusion_cells(pred, label, prediction).select(
        F.expr(
            "stack(2, 'BENIGN', tn, fp, 'ATTACK', fn, tp) AS (actual_class, predicted_benign, predicted_attack)"
        )
    )


def compare_model_versions(
    scores: DataFrame,
    key: str = FLOW_ID,
    version_col: str = "model_version",
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Per model version: distinct flows, accuracy, weighted F1, attack precision and recall."""
    deduped = scores.select(key, version_col, label, prediction).dropDuplicates([key, version_col])
    cells = deduped.groupBy(version_col).agg(F.count(F.lit(1)).alias("flows"), *cell_aggregates(label, prediction))
    m = metric_columns()
    return cells.select(
        version_col, "flows", m["accuracy"].alias("accuracy"), m["weighted_f1"].alias("weighted_f1"),
        m["attack_precision"].alias("attack_precision"), m["attack_recall"].alias("attack_recall"),
    )


def version_cells(scores: DataFrame, key: str = FLOW_ID, version_col: str = "model_version") -> DataFrame:
    """The four confusion cells of every model version; appended repeats of a flow count once."""
    once = scores.select(key, version_col, "label", "prediction").dropDuplicates([key, version_col])
    return once.groupBy(version_col).agg(*cell_aggregates())


def version_metrics(cells: DataFrame, version_col: str = "model_version") -> DataFrame:
    """(version, metric, value, percent), rounded, from the cells of every version."""
    pairs = ", ".join(f"'{m}', {m}" for m in METRICS)
    long = quality_metrics(cells).select(version_col, F.expr(f"stack({len(METRICS)}, {pairs}) AS (metric, value)"))
    percent = F.round(F.col("value") * 100.0, 2).alias("percent")
    return long.select(version_col, "metric", F.round("value", 4).alias("value"), percent)


def version_confusion(cells: DataFrame, version_col: str = "model_version") -> DataFrame:
    """(version, actual, predicted, count) from the cells of every version; absent pairs count 0."""
    return cells.select(
        version_col, F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, count)")
    )


def flagged_by_label(scored: DataFrame, flows: DataFrame, key: str = FLOW_ID, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per flow label: scored flows, flows predicted as attack and that share.

    ``scored`` holds one row per flow; it meets the flow table in an equi-join
    on the flow id, which is unique there, so no key is hot.
    """
    joined = scored.select(key, prediction).join(flows.select(key, label), key, "inner")
    counts = joined.groupBy(label).agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col(prediction) == F.lit(1.0)).alias("flagged")
    )
    return counts.withColumn("flagged_share", F.col("flagged") / F.col("flows"))
