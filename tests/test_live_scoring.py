"""Scores and attack rates kept while messages arrive: restarts, batches and late messages."""

import datetime as dt
import json

from pyspark.sql import functions as F

from flowlens.operators.features import binary_labels
from flowlens.operators.model import ForestSettings, load_model, save_model, train_forest
from flowlens.plans.common import cleaned_flows
from flowlens.sources.topic import MESSAGE_SCHEMA, read_messages, table_topic
from flowlens.streaming.hourly import attack_rate_by_hour, follow_attack_rate
from flowlens.streaming.scoring import score_flow_stream, score_messages


def test_scores_survive_a_restart(spark, small, scratch):
    fitted = train_forest(binary_labels(cleaned_flows(spark, small)), ForestSettings(num_trees=5, max_depth=6))
    model = save_model(fitted, f"{scratch}/model")
    messages = spark.read.parquet(f"{small}/flow_messages.parquet")
    for part in range(3):  # the topic grows between runs
        messages.where(F.col("message_offset") % 3 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        score_flow_stream(spark, table_topic(f"{scratch}/topic"), model, f"{scratch}/scores", f"{scratch}/checkpoint", trigger=None).awaitTermination()
    found = sorted(map(tuple, spark.read.parquet(f"{scratch}/scores").collect()), key=lambda r: r[:3])
    batch = score_messages(read_messages(spark, table_topic(f"{scratch}/topic")), load_model(model))
    assert found == sorted(map(tuple, batch.collect()), key=lambda r: r[:3])
    assert len(found) == messages.count()
    scored = [r for r in found if r[4] is not None]
    assert 0 < len(scored) < len(found) and all(0 <= r[4] <= 1 and r[5] == float(r[4] > 0.5) for r in scored)
    assert all(r[5] is None for r in found if r[4] is None)


def message(offset, sent, broker, label="BENIGN"):
    start = dt.datetime(2026, 3, 9, 0, 0, tzinfo=dt.timezone.utc)
    value = {"_ingest_ts": None if sent is None else start.timestamp() + sent * 3600, "label": label}
    return offset, 0, "t", start + dt.timedelta(hours=broker), None, bytearray(json.dumps(value).encode())


def test_hours_with_late_messages(spark, scratch):
    batches = [  # made-up messages: (offset, hour sent, hour at the broker)
        [message(0, 0.1, 0.2), message(1, 0.5, 0.6, "DoS"), message(2, 1.9, 2.0)],
        [message(3, 0.9, 2.8, "DoS"), message(4, 0.8, 2.9), message(5, 3.5, 3.5), message(6, None, 3.5), message(7, 3.6, 3.6, None)],
        [message(8, 9.0, 9.0), message(9, 3.9, 9.1, "DoS"), message(10, 7.2, 9.2), message(11, 5.0, 9.3)],
    ]
    hours, late = f"{scratch}/hours", f"{scratch}/late"
    for rows in batches:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        for query in follow_attack_rate(spark, table_topic(f"{scratch}/topic"), hours, late, f"{scratch}/checkpoint", trigger=None):
            query.awaitTermination()
    found = attack_rate_by_hour(spark.read.parquet(hours), spark.read.parquet(late))
    assert {r[0].hour: tuple(r[1:]) for r in found.collect()} == {
        0: (3, 2, 2 / 3, 1), 1: (1, 0, 0.0, 0), 3: (1, 0, 0.0, 1), 5: (0, 0, 0.0, 1), 7: (1, 0, 0.0, 0), 9: (1, 0, 0.0, 0)
    }


def test_hours_are_counted_in_all_partitions(spark, scratch):
    """One task that counts every hour would need memory for all partitions of the state."""
    rows = [message(i, i, i) for i in range(20)]  # made-up messages
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic")
    counting, late = follow_attack_rate(
        spark, table_topic(f"{scratch}/topic"), f"{scratch}/hours", f"{scratch}/late", f"{scratch}/checkpoint", trigger=None
    )
    for query in (counting, late):
        query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(counting.runId))]
    tasks = {tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds}
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in tasks
    assert spark.read.parquet(f"{scratch}/hours").count() == 20
