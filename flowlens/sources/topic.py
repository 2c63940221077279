"""Message topics: a Kafka topic, a stored table of delivered messages, or text files.

Every reader returns the same columns: ``topic``, ``topic_partition``,
``message_offset``, ``broker_ts``, ``msg_key`` and ``value`` (binary), so the
decoding operators do not care where messages came from.  Kafka needs the
``spark-sql-kafka`` connector matching the installed Spark on the classpath.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


@dataclass(frozen=True)
class Topic:
    """Where messages live.  ``kind`` is 'kafka', 'table' (Parquet) or 'text' (JSON lines)."""

    kind: str
    path: str | None = None
    servers: str | None = None
    name: str | None = None


def kafka_topic(servers: str, name: str) -> Topic:
    """A Kafka topic on the given bootstrap servers."""
    return Topic("kafka", servers=servers, name=name)


def table_topic(path: str) -> Topic:
    """A Parquet table of delivered messages with :data:`MESSAGE_SCHEMA` columns."""
    return Topic("table", path=path)


def text_topic(path: str) -> Topic:
    """A folder of text files holding one JSON message per line."""
    return Topic("text", path=path)


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("message_offset"),
        F.col("partition").alias("topic_partition"),
        "topic",
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        "value",
    )


def _text_columns(df: DataFrame, name: str | None) -> DataFrame:
    return df.select(
        F.lit(None).cast("bigint").alias("message_offset"),
        F.lit(None).cast("int").alias("topic_partition"),
        F.lit(name).cast("string").alias("topic"),
        F.lit(None).cast("timestamp").alias("broker_ts"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("value"),
    )


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of the topic as a batch, from the earliest offset."""
    if topic.kind == "kafka":
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .load()
        )
        return _kafka_columns(raw)
    if topic.kind == "table":
        return spark.read.parquet(topic.path).select(*MESSAGE_SCHEMA.fieldNames())
    if topic.kind == "text":
        return _text_columns(spark.read.text(topic.path), topic.name)
    raise ValueError(f"unknown topic kind {topic.kind!r}")


def stream_messages(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream from the earliest offset.

    ``max_per_trigger`` caps a micro-batch: in messages for Kafka, in files
    for file-based topics.  Without it a backlog is read in one batch.
    """
    if topic.kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return _kafka_columns(reader.load())
    reader = spark.readStream
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    if topic.kind == "table":
        path = topic.path
        if _is_local_file(path):
            folder, base = os.path.split(path.rstrip("/"))
            reader = reader.option("pathGlobFilter", base)
            path = folder
        return reader.schema(MESSAGE_SCHEMA).parquet(path).select(*MESSAGE_SCHEMA.fieldNames())
    if topic.kind == "text":
        return _text_columns(reader.text(topic.path), topic.name)
    raise ValueError(f"unknown topic kind {topic.kind!r}")


def publish(messages: DataFrame, topic: Topic) -> None:
    """Append unkeyed messages (a string or binary ``value`` column) to the topic."""
    values = messages.select(F.col("value"))
    if topic.kind == "kafka":
        (
            values.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .option("kafka.acks", "1")
            .option("kafka.linger.ms", "5")
            .save()
        )
    elif topic.kind == "text":
        values.select(F.col("value").cast("string").alias("value")).write.mode("append").text(topic.path)
    else:
        raise ValueError(f"cannot publish to a {topic.kind!r} topic")
