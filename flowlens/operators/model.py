"""The benign-versus-attack random forest.

The assembler and the forest are fitted and saved as one PipelineModel, so the
feature names and their order travel with the model.  Training is MLlib's
distributed forest: executors build histograms of their rows and only split
statistics reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.operators.features import complete_rows, feature_assembler, kept, spread
from flowlens.schema import BINARY_LABEL, FEATURE_COLUMNS, FLOW_ID

#: Rows from which the order of a training table is learned.  A table of no more rows is trained on in the order it has.
ORDER_ROWS = 100_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters (defaults: 50 trees, depth 12, Gini, 32 bins, bootstrap) and execution settings."""
    num_trees: int = 50
    max_depth: int = 12
    seed: int = 42
    impurity: str = "gini"
    max_bins: int = 32
    feature_subset: str = "auto"
    bootstrap: bool = True
    # Execution only: keep each row's tree node in a cached column between
    # passes instead of re-routing rows through the trees; checkpointed every
    # 10 passes into the session's checkpoint folder.
    cache_node_ids: bool = True
    # Memory for one task's split statistics.  It sets how many nodes grow in one
    # pass, and the random feature subsets follow that order, so it is part of what
    # determines the forest and never follows the session's heap or cores.  Four
    # tasks at once fit a heap of 1 GB.
    max_memory_mb: int = 64


def forest_pipeline(
    settings: ForestSettings = ForestSettings(),
    features: Sequence[str] = FEATURE_COLUMNS,
    target: str = BINARY_LABEL,
) -> Pipeline:
    """Assembler and random forest as one unfitted pipeline."""
    forest = RandomForestClassifier(
        labelCol=target,
        featuresCol="features",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        impurity=settings.impurity,
        maxBins=settings.max_bins,
        featureSubsetStrategy=settings.feature_subset,
        bootstrap=settings.bootstrap,
        cacheNodeIds=settings.cache_node_ids,
        checkpointInterval=10,
        maxMemoryInMB=settings.max_memory_mb,
    )
    return Pipeline(stages=[feature_assembler(features), forest])


def alike_together(df: DataFrame, rows: int, features: Sequence[str] = FEATURE_COLUMNS, target: str = BINARY_LABEL) -> DataFrame:
    """All rows, spread over the cores, with those that are alike next to each other in each partition.

    A training pass adds every row to the statistics of its node in each tree, and these
    fill tens of megabytes.  Neighbours that belong to the same nodes find them in the
    processor's cache.  Which rows are alike is told by the leaves of one tree, fitted on
    about ``ORDER_ROWS`` of the ``rows``; it decides on their order and nothing else.
    """
    if rows <= ORDER_ROWS:
        return spread(df, rows=rows)
    assembler = feature_assembler(features)
    tree = DecisionTreeRegressor(labelCol=target, maxDepth=10, leafCol="leaf", seed=1)
    leaves = tree.fit(assembler.transform(df.sample(ORDER_ROWS / rows, seed=1))).transform(assembler.transform(df))
    return spread(leaves.select(*df.columns, "leaf"), rows=rows).sortWithinPartitions("leaf").drop("leaf")


def train_forest(
    df: DataFrame, settings: ForestSettings = ForestSettings(), features: Sequence[str] = FEATURE_COLUMNS, target: str = BINARY_LABEL
) -> PipelineModel:
    """Fit assembler and forest on rows without null or NaN features; no class weights.

    The forest is returned without its training summary: the summary holds a
    handle on the session, which scoring tasks would otherwise have to
    serialise, and nothing here reads it.
    """
    # Every level of every tree is one pass over the rows; a table stored as a
    # few large row groups would otherwise train on a few cores.  The fit also reads
    # its input several times before the first tree, to count classes and place bins.
    columns = [*features, target, *(c for c in df.columns if c == FLOW_ID)]
    with kept(complete_rows(df, features).select(*columns)) as data:
        rows = data.count()
        if not rows:
            raise ValueError("no rows with a complete set of features to train on")
        with kept(alike_together(data, rows, features, target)) as ordered:
            fitted = forest_pipeline(settings, features, target).fit(ordered)
    assembler, forest = fitted.stages
    return PipelineModel(stages=[assembler, forest.copy()])


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    """The forest stage of a fitted pipeline."""
    return model.stages[-1]


def feature_names(model: PipelineModel) -> list[str]:
    """Feature names in vector order, as the pipeline's assembler stores them."""
    return list(model.stages[0].getInputCols())


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability_attack`` and ``prediction`` (1.0 above 0.5, else 0.0; ties go to benign)."""
    scored = model.transform(df)
    p = vector_to_array("probability").getItem(1)
    return scored.withColumn("probability_attack", p).withColumn(
        "prediction", F.when(F.col("probability_attack") > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    ).drop("features", "rawPrediction", "probability")


def save_model(model: PipelineModel, path: str) -> str:
    """Save the model at a new path; jobs keep each fitted model in a fresh folder."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(path)


def predictions_of_both(before: PipelineModel, after: PipelineModel, df: DataFrame) -> DataFrame:
    """Score rows with two models in one pass: features are assembled once."""
    assembled = before.stages[0].transform(df)
    a = forest_of(before).copy().setPredictionCol("prediction_before").setRawPredictionCol("_raw_b").setProbabilityCol("_prob_b")
    b = forest_of(after).copy().setPredictionCol("prediction_after").setRawPredictionCol("_raw_a").setProbabilityCol("_prob_a")
    return b.transform(a.transform(assembled)).drop("_raw_b", "_prob_b", "_raw_a", "_prob_a", "features")


def feature_importance(spark: SparkSession, model: PipelineModel, k: int = 15) -> DataFrame:
    """The k largest importances with rank and feature name, rounded to 6 decimals.

    Importances are one value per feature (22 here), held by the model itself;
    ties keep the table's column order.
    """
    values = forest_of(model).featureImportances.toArray().tolist()
    names = feature_names(model)
    order = sorted(range(len(names)), key=lambda i: (-values[i], i))[:k]
    rows = [(rank + 1, names[i], round(float(values[i]), 6)) for rank, i in enumerate(order)]
    schema = T.StructType(
        [T.StructField("rank", T.IntegerType()), T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def model_summary(spark: SparkSession, model: PipelineModel, weights: tuple[float, float] = (0.8, 0.2)) -> DataFrame:
    """One row of the fitted forest's settings and the split it was trained with."""
    forest = forest_of(model)
    total = weights[0] + weights[1]
    row = (
        forest.getNumTrees,
        forest.getOrDefault("maxDepth"),
        forest.numFeatures,
        forest.getOrDefault("impurity"),
        forest.getOrDefault("maxBins"),
        weights[0] / total,
        weights[1] / total,
        int(forest.getOrDefault("seed")),
    )
    schema = T.StructType(
        [
            T.StructField("num_trees", T.IntegerType()),
            T.StructField("max_depth", T.IntegerType()),
            T.StructField("num_features", T.IntegerType()),
            T.StructField("impurity", T.StringType()),
            T.StructField("max_bins", T.IntegerType()),
            T.StructField("train_fraction", T.DoubleType()),
            T.StructField("test_fraction", T.DoubleType()),
            T.StructField("seed", T.LongType()),
        ]
    )
    return spark.createDataFrame([row], schema)
