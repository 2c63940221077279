"""The attack rate per hour of sending, kept while traffic arrives.

Counts of an hour live in the stream's state until no message in time can belong to
it any more, then they are forgotten; every micro-batch appends the hours it changed
to a table.  Messages that come too late go to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.messages import decode_messages
from flowlens.schema import BENIGN, INGEST_TS, LABEL
from flowlens.sources.topic import Topic, stream_messages
from flowlens.streaming.ingest import BATCH_ID, stream_to_parquet

ENVELOPE = T.StructType([T.StructField(LABEL, T.StringType()), T.StructField(INGEST_TS, T.DoubleType())])
#: Seconds between the first and the last moment that a timestamp can name, years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def sent_messages(messages: DataFrame, late_after: str = "2 hours") -> DataFrame:
    """Messages with a label and a send time: when they were sent, whether they came late and whether they are attacks."""
    rows = decode_messages(messages, ENVELOPE, keep=("topic", "topic_partition", "message_offset", "broker_ts"))
    rows = rows.where(F.col(LABEL).isNotNull() & F.col(INGEST_TS).between(FIRST_SECOND, LAST_SECOND))
    rows = rows.withColumn("sent_at", F.timestamp_micros(F.round(F.col(INGEST_TS) * 1_000_000).cast("long")))
    late = F.col("broker_ts") > F.col("sent_at") + F.expr(f"interval {late_after}")
    return rows.withColumns({"late": late, "attack": F.col(LABEL) != BENIGN}).drop(LABEL, INGEST_TS)


def follow_attack_rate(
    spark: SparkSession, topic: Topic, hours: str, late_messages: str, checkpoint: str,
    late_after: str = "2 hours", keep_state: str = "3 hours", trigger: str | None = "1 minute", max_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start both streams: running counts per hour into ``hours``, late messages into ``late_messages``.

    An hour's counts are forgotten ``keep_state`` after the newest send time seen.  It
    is longer than ``late_after``, so that clocks which run ahead don't cost messages.
    """
    sent = sent_messages(stream_messages(spark, topic, max_per_trigger), late_after)
    window = F.window("sent_at", "1 hour").alias("w")
    counts = sent.where(~F.col("late")).withWatermark("sent_at", keep_state).groupBy(window).agg(
        F.count(F.lit(1)).alias("flows"), F.count_if("attack").alias("attacks")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(F.col("w.start").alias("window_start"), "flows", "attacks", F.lit(batch_id).cast("long").alias(BATCH_ID))
        # Shuffled into one file: coalescing would put the counts of all hours, and their memory, in one task.
        changed.repartition(1).write.mode("append").parquet(hours)

    running = counts.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/hours").foreachBatch(write)
    running = running.trigger(availableNow=True) if trigger is None else running.trigger(processingTime=trigger)
    return [running.start(), stream_to_parquet(sent.where("late"), late_messages, f"{checkpoint}/late", trigger)]


def attack_rate_by_hour(hours: DataFrame, late_messages: DataFrame) -> DataFrame:
    """Per hour of sending: flows in time, attacks among them, their share, and late flows.

    A micro-batch that ran twice appended the same counts twice; the newest ones count.
    """
    newest = hours.groupBy("window_start").agg(F.max_by(F.struct("flows", "attacks"), BATCH_ID).alias("c")).select("window_start", "c.*")
    late = late_messages.groupBy(F.date_trunc("hour", "sent_at").alias("window_start")).agg(F.count(F.lit(1)).alias("late_flows"))
    both = newest.join(late, "window_start", "full_outer").fillna(0, ["flows", "attacks", "late_flows"])
    share = F.coalesce(F.try_divide(F.col("attacks").cast("double"), F.col("flows").cast("double")), F.lit(0.0))
    return both.select("window_start", "flows", "attacks", share.alias("attack_share"), "late_flows")
