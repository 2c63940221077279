"""Scoring flow messages as they arrive, with a model that was saved before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.messages import decode_messages
from flowlens.operators.model import feature_names, load_model, predict
from flowlens.schema import FLOW_ID, UNIFIED_SCHEMA
from flowlens.sources.topic import Topic, stream_messages
from flowlens.streaming.ingest import stream_to_parquet

MESSAGE_KEY = ("topic", "topic_partition", "message_offset")


def score_messages(messages: DataFrame, model: PipelineModel, schema: T.StructType = UNIFIED_SCHEMA, keep: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """The ``keep`` columns, flow id, attack probability and predicted class of every message, batch or stream.

    A message that lacks a feature, or can't be read, stays with null results.
    """
    features = feature_names(model)
    flows = decode_messages(messages, schema, keep=tuple(keep))
    present = F.lit(True)
    for name in features:
        present = present & F.col(name).isNotNull()
    flows = flows.withColumn("_complete", present).fillna(0, subset=features)
    scored = predict(model, flows)
    result = lambda c: F.when(F.col("_complete"), F.col(c)).alias(c)
    return scored.select(*keep, FLOW_ID, result("probability_attack"), result("prediction"))


def score_flow_stream(
    spark: SparkSession, topic: Topic, model_path: str, store: str, checkpoint: str,
    schema: T.StructType = UNIFIED_SCHEMA, trigger: str | None = "10 seconds", max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the score of every arriving message to ``store``; a restart neither loses nor repeats one."""
    scored = score_messages(stream_messages(spark, topic, max_per_trigger), load_model(model_path), schema)
    return stream_to_parquet(scored, store, checkpoint, trigger)
