"""Model jobs: fit the forest on the cleaned flows, score, save, reload, explain and time it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import evaluate, features, model, sampling, sweep, tuning, unseen
from flowlens.plans.common import cleaned_flows
from flowlens.plans.streams import store_flows_once
from flowlens.schema import BINARY_LABEL, CAPTURE_FILE, FEATURE_COLUMNS, FLOW_ID
from flowlens.session import run_dir
from flowlens.sources.results import read_results, write_results

log = logging.getLogger(__name__)

SETTINGS = model.ForestSettings()
KEYED_TEST_FRACTION = 0.2
#: Rows that forests fitted at the same time may train on together: each row takes about 1 KB of the executors' memory.
ROWS_AT_ONCE = 4_000_000


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flows with the binary target and no null or NaN feature, spread over the cores."""
    return features.spread(features.complete_rows(features.binary_labels(cleaned_flows(spark, tables_dir))))


@dataclass
class KeyedFit:
    """A forest fitted on the keyed training part, its test part and where it was saved."""
    model: PipelineModel
    test: DataFrame
    path: str


def fit_keyed(spark: SparkSession, tables_dir: str, settings: model.ForestSettings = SETTINGS) -> KeyedFit:
    """Fit on the keyed training part and save the model with its feature names."""
    tagged = sampling.keyed_split(model_input(spark, tables_dir), test_fraction=KEYED_TEST_FRACTION, seed=settings.seed)
    fitted = model.train_forest(tagged.where("split = 'train'"), settings)
    path = model.save_model(fitted, run_dir(spark, "forest"))
    return KeyedFit(fitted, tagged.where("split = 'test'").drop("split"), path)


def saved_or_fitted(spark: SparkSession, tables_dir: str, model_path: str | None) -> PipelineModel:
    """The model saved at ``model_path``, or one fitted on the keyed training part if no path is given."""
    return model.load_model(model_path) if model_path else fit_keyed(spark, tables_dir).model


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row describing the fitted forest and its accuracy on the keyed test part."""
    fit = fit_keyed(spark, tables_dir)
    scored = model.predict(fit.model, fit.test)
    acc = evaluate.metric(scored.select(F.col(BINARY_LABEL).alias("label"), "prediction"), "accuracy")
    forest = model.forest_of(fit.model)
    return acc.select(
        F.lit(forest.getNumTrees).cast("int").alias("num_trees"),
        F.lit(forest.getOrDefault("maxDepth")).cast("int").alias("max_depth"),
        F.lit(forest.numFeatures).cast("int").alias("num_features"),
        F.lit(forest.numClasses).cast("int").alias("num_classes"),
        F.col("accuracy").alias("test_accuracy"),
    )


def predict_flows(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Attack probability and predicted class of every keyed test flow, by a saved forest or one fitted on the training part."""
    if model_path:
        tagged = sampling.keyed_split(model_input(spark, tables_dir), test_fraction=KEYED_TEST_FRACTION, seed=SETTINGS.seed)
        fitted, test = model.load_model(model_path), tagged.where("split = 'test'").drop("split")
    else:
        fit = fit_keyed(spark, tables_dir)
        fitted, test = fit.model, fit.test
    return model.predict(fitted, test).select(FLOW_ID, "probability_attack", "prediction")


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the fitted model and of the same model saved and loaded back."""
    fit = fit_keyed(spark, tables_dir)
    reloaded = model.load_model(fit.path)
    both = model.predictions_of_both(fit.model, reloaded, fit.test)
    return both.select(FLOW_ID, "prediction_before", "prediction_after")


def feature_importance(spark: SparkSession, tables_dir: str, k: int = 15, model_path: str | None = None) -> DataFrame:
    """The ``k`` most important features of a saved forest, or of one fitted on the keyed training part."""
    return model.feature_importance(spark, saved_or_fitted(spark, tables_dir, model_path), k)


def model_summary(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Settings of a saved forest, or of one fitted on the keyed training part, read from the model."""
    fitted = saved_or_fitted(spark, tables_dir, model_path)
    return model.model_summary(spark, fitted, (1.0 - KEYED_TEST_FRACTION, KEYED_TEST_FRACTION))


def tune_forest(
    spark: SparkSession, tables_dir: str, num_trees: Sequence[int] = (20, 50), max_depths: Sequence[int] = (8, 12)
) -> DataFrame:
    """Mean F1 of every pair of settings over three folds; the best one is fitted on all training flows, tested and saved."""
    flows = model_input(spark, tables_dir).select(FLOW_ID, *FEATURE_COLUMNS, BINARY_LABEL)
    with features.kept(sampling.keyed_split(flows, test_fraction=KEYED_TEST_FRACTION, seed=SETTINGS.seed)) as tagged:
        train, test = tagged.where("split = 'train'"), tagged.where("split = 'test'")
        tried = tuning.cross_validate(train, num_trees, max_depths, SETTINGS)
        best, _ = max(tried, key=lambda t: t[1])  # the first of equals: fewer trees, then smaller depth
        fitted = model.train_forest(train, best)
        log.info("chosen forest saved at %s", model.save_model(fitted, run_dir(spark, "tuned-forest")))
        test_f1 = tuning.weighted_f1(fitted, test)
    rows = [(s.num_trees, s.max_depth, f1, s == best, test_f1 if s == best else None) for s, f1 in tried]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_f1 double, chosen boolean, test_f1 double")


def retrain_with_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest fitted on known flows against one that also learned from arrived ones; the better one is saved."""
    columns = [FLOW_ID, *FEATURE_COLUMNS, BINARY_LABEL]
    arrived = features.complete_rows(features.binary_labels(store_flows_once(spark, tables_dir))).where(F.col(FLOW_ID).isNotNull())
    both = model_input(spark, tables_dir).select(*columns, F.lit("known").alias("test_set")).union(
        arrived.select(*columns, F.lit("arrived"))
    )
    with features.kept(sampling.keyed_split(both, test_fraction=KEYED_TEST_FRACTION, seed=SETTINGS.seed)) as tagged:
        train, test = tagged.where("split = 'train'"), tagged.where("split = 'test'")
        forests = {
            "current": model.train_forest(train.where("test_set = 'known'"), SETTINGS),
            "retrained": model.train_forest(train, SETTINGS),
        }
        compared = tuning.compare_forests(forests["current"], forests["retrained"], test)
    better = compared.where("chosen").first()["model"]
    log.info("%s forest saved at %s", better, model.save_model(forests[better], run_dir(spark, "kept-forest")))
    return compared


def evaluate_unseen_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture segment, the attacks and false alarms of a forest that never saw that segment."""
    with features.kept(model_input(spark, tables_dir).select(FLOW_ID, CAPTURE_FILE, *FEATURE_COLUMNS, BINARY_LABEL)) as flows:
        at_once = min(4, max(1, ROWS_AT_ONCE // max(1, flows.count())))
        return unseen.quality_by_capture(flows, lambda train: model.train_forest(train, SETTINGS), at_once=at_once)


@dataclass
class ForestRun:
    """Outputs of one holdout evaluation: model path, metrics, confusion counts, importances."""
    model_path: str
    metrics: DataFrame
    confusion: DataFrame
    importance: DataFrame


def train_and_evaluate(spark: SparkSession, tables_dir: str, out: str | None = None, settings: model.ForestSettings = SETTINGS) -> ForestRun:
    """Random 80/20 split of the cleaned flows, fit, score the holdout once, write the results."""
    return evaluate_forest(spark, model_input(spark, tables_dir), out, settings)


def evaluate_forest(spark: SparkSession, table: DataFrame, out: str | None = None, settings: model.ForestSettings = SETTINGS) -> ForestRun:
    """Random 80/20 split of a model-ready table, fit, score the holdout once, write metrics, confusion and importances.

    ``table`` holds the 22 features and the binary target; rows with a null or
    NaN feature are left out.  The holdout's (actual, predicted) pairs are
    counted once; every metric is derived from those four cells.
    """
    base = out or run_dir(spark, "forest-run")
    train, test = sampling.train_test_split(features.spread(features.complete_rows(table)), (0.8, 0.2), settings.seed)
    fitted = model.train_forest(train, settings)
    model_path = model.save_model(fitted, f"{base}/model")
    pairs = model.predict(fitted, test).select(F.col(BINARY_LABEL).alias("label"), "prediction")
    counts_path = write_results(evaluate.confusion_counts(pairs), f"{base}/confusion", "confusion")
    confusion = read_results(spark, counts_path, "confusion")
    metrics = evaluate.stack_metrics(evaluate.cells_from_counts(confusion))
    write_results(evaluate.round_metrics(metrics), f"{base}/metrics", "metrics")
    importance_path = write_results(model.feature_importance(spark, fitted, 15), f"{base}/importance", "importance")
    return ForestRun(model_path, metrics, confusion, read_results(spark, importance_path, "importance"))


def train_flow_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of the forest trained on a random 80% of the cleaned flows."""
    return train_and_evaluate(spark, tables_dir).metrics


def training_size_sweep(spark: SparkSession, tables_dir: str, fractions=(0.25, 0.5, 1.0), out: str | None = None) -> DataFrame:
    """Fit times on 25%, 50% and all of the model input, written as a headed CSV table."""
    timings = sweep.training_sweep(
        model_input(spark, tables_dir), lambda train: model.train_forest(train, SETTINGS), fractions, SETTINGS.seed
    )
    path = write_results(timings, out or run_dir(spark, "timings"), "timings")
    return read_results(spark, path, "timings")
