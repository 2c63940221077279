"""Running totals over ordered values, and what follows from them: drift and alert thresholds.

A running total by one window would put a whole group into one task.  Here equal
values are counted first, the counted values are dealt out in ranges, totals run
inside each range, and each range is moved up by the totals of those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.schema import FEATURE_COLUMNS
from flowlens.session import run_dir
from flowlens.sources.tables import write_parquet


def in_ranges(values: DataFrame, *order: str) -> DataFrame:
    """``values`` in ranges of ``order``, numbered upwards in ``_range``.

    The ranges are written out, because a repeated range partitioning could cut them elsewhere.
    """
    spark = values.sparkSession
    ranges = values.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    return spark.read.parquet(write_parquet(ranges, run_dir(spark, "ranges")))


def running_totals(values: DataFrame, group: str, order: str, sums: Sequence[str]) -> DataFrame:
    """Add, for each column of ``sums``, ``<name>_upto`` (up to and with this value) and ``<name>_all`` of its group.

    ``values`` holds each (group, order) once.
    """
    ranges = in_ranges(values, group, order)
    totals = ranges.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        group, "_range",
        *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}_before") for c in sums],
        *[F.sum(f"_{c}").over(whole).alias(f"{c}_all") for c in sums],
    )
    inside = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.withColumns({f"_{c}_inside": F.sum(c).over(inside) for c in sums}).join(totals, [group, "_range"])
    upto = [(F.col(f"_{c}_before") + F.col(f"_{c}_inside")).alias(f"{c}_upto") for c in sums]
    return running.select(*values.columns, *upto, *[f"{c}_all" for c in sums])


def latest_before(times: DataFrame, events: DataFrame, time: str, event_time: str, event: str) -> DataFrame:
    """(time, event, event_time) for every distinct ``time``: the last event at or before it, or nulls.

    Of events at one moment the one with the largest ``event`` counts.  No time is paired
    with more than one event: both are put in one order, in which the latest event so far is carried on.
    """
    known = F.struct(F.col(event_time).alias("at"), F.col(event).alias("event"))
    asked = times.select(F.col(time).alias("t")).distinct().select("t", F.lit(True).alias("asked"), F.lit(None).alias("last"))
    moments = asked.union(events.select(F.col(event_time), F.lit(False), known)).groupBy("t").agg(F.max("asked").alias("asked"), F.max("last").alias("last"))
    ranges = in_ranges(moments, "t")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    carried = ranges.groupBy("_range").agg(F.max("last").alias("last")).select("_range", F.max("last").over(earlier).alias("carried"))
    inside = Window.partitionBy("_range").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    found = ranges.withColumn("inside", F.max("last").over(inside)).join(carried, "_range").where("asked")
    last = F.coalesce("inside", "carried")
    return found.select(F.col("t").alias(time), last["event"].alias(event), last["at"].alias(event_time))


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def threshold_curve(scores: DataFrame) -> DataFrame:
    """For every model version and distinct attack probability: what flagging from there up catches and costs.

    ``scores`` holds flow_id, model_version, label (0.0 or 1.0) and probability_attack;
    rows that repeat a flow and version count once.
    """
    once = scores.dropDuplicates(["flow_id", "model_version"])
    counted = once.groupBy("model_version", F.col("probability_attack").alias("threshold")).agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("label") == 1.0).alias("attacks"), F.count_if(F.col("label") == 0.0).alias("benign")
    )
    curve = running_totals(counted, "model_version", "threshold", ("flows", "attacks", "benign"))
    from_here = lambda c: F.col(f"{c}_all") - F.col(f"{c}_upto") + F.col(c)
    curve = curve.withColumns({"flagged": from_here("flows"), "caught": from_here("attacks"), "false_alarms": from_here("benign")})
    return curve.select(
        "model_version", "threshold", "flagged", "caught", "false_alarms",
        _share(F.col("caught"), F.col("flagged")).alias("precision"),
        _share(F.col("caught"), F.col("attacks_all")).alias("recall"),
        _share(F.col("false_alarms"), F.col("benign_all")).alias("false_alarm_rate"),
    )


def feature_values(flows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """(feature, value) for every feature value that is neither null nor NaN, as doubles."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]
    values = flows.select(F.explode(F.array(*pairs)).alias("v")).select("v.*")
    return values.where(F.col("value").isNotNull() & ~F.isnan("value"))


def feature_drift(known: DataFrame, arrived: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature, the largest gap between the two cumulative distributions, exact over all values.

    0 means the same proportions, 1 that no value of one side reaches the other; null
    when a side has no values.
    """
    sides = feature_values(known, features).select("feature", "value", F.lit(1).alias("known"), F.lit(0).alias("arrived")).union(
        feature_values(arrived, features).select("feature", "value", F.lit(0), F.lit(1))
    )
    counted = sides.groupBy("feature", "value").agg(F.sum("known").alias("known"), F.sum("arrived").alias("arrived"))
    running = running_totals(counted, "feature", "value", ("known", "arrived"))
    gap = F.abs(F.try_divide("known_upto", "known_all") - F.try_divide("arrived_upto", "arrived_all"))
    found = running.groupBy("feature").agg(
        F.max("known_all").alias("known_values"), F.max("arrived_all").alias("arrived_values"), F.max(gap).alias("distance")
    )
    names = known.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return names.join(found, "feature", "left").fillna(0, ["known_values", "arrived_values"])
