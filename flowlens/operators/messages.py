"""Replay of the flow table as JSON messages, and checks of what a topic delivered.

Positions: every row of a stored table gets a dense 0-based position in scan
order (files by path, rows in file order), computed from file metadata so that
it never depends on how the scan is split.  Decoding: message bytes are read as
UTF-8 with invalid sequences replaced, then parsed against the unified schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.json import (
    decode_json,
    is_json_integer,
    is_json_number,
    is_json_string,
    json_object_text,
    keep_computed,
    lenient_schema,
    parse_object,
    typed_field,
    utf8_text,
)
from flowlens.schema import FEATURE_COLUMNS, FLOW_ID, INGEST_TS, LABEL, ROW_INDEX, UNIFIED_SCHEMA
from flowlens.session import shared_dir

# Rows per position block.  A block is the unit of the in-order window, so a
# task never holds more than this many rows, however large a file is.  The
# per-block tables hold one row per block; adaptive execution broadcasts them
# only when their measured size is under the broadcast threshold and shuffles
# them otherwise.
BLOCK_ROWS = 1 << 20


def with_scan_position(df: DataFrame) -> DataFrame:
    """Add the source file and the row's position in it; call on a scan before any filter."""
    return df.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})


def index_rows(df: DataFrame, block_rows: int = BLOCK_ROWS, index: str = ROW_INDEX) -> DataFrame:
    """Add a dense 0-based ``index`` in scan order to rows that carry ``_file`` and ``_row``.

    ``df`` may be filtered after :func:`with_scan_position`; positions are dense
    over the rows that remain.  Rows are numbered inside (file, block) groups
    of at most ``block_rows`` rows; each group's offset is a running sum over a
    small table of group counts.
    """
    keyed = df.withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)))
    blocks = keyed.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    in_order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", F.coalesce(F.sum("_n").over(in_order), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_file", "_block").orderBy("_row")
    numbered = keyed.withColumn("_rank", F.row_number().over(within))
    return numbered.join(offsets, ["_file", "_block"]).withColumn(
        index, (F.col("_offset") + F.col("_rank") - 1).cast("bigint")
    ).drop("_file", "_row", "_block", "_rank", "_offset")


def file_offsets(positioned: DataFrame) -> DataFrame:
    """Per scanned file: its rows and the position of its first row, files ordered by path.

    One row per file, from a scan that reads no data columns.
    """
    files = positioned.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("_file", "_rows", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))


def index_stored_rows(positioned: DataFrame, offsets: DataFrame, index: str = ROW_INDEX) -> DataFrame:
    """Dense positions for a scan that keeps every row: file offset plus row index, no shuffle of rows."""
    return positioned.join(offsets.select("_file", "_offset"), "_file").withColumn(
        index, (F.col("_offset") + F.col("_row")).cast("bigint")
    ).drop("_file", "_row", "_offset")


def slice_rows(indexed: DataFrame, skip: int = 0, limit: int | None = None, index: str = ROW_INDEX) -> DataFrame:
    """Rows with skip <= index < skip + limit; no limit means the rest."""
    if skip < 0:
        raise ValueError("skip must be at least 0")
    cond = F.col(index) >= F.lit(skip)
    if limit is not None:
        cond = cond & (F.col(index) < F.lit(skip + limit))
    return indexed.where(cond)


def stamp_send_time(df: DataFrame) -> DataFrame:
    """Add each row's own send time: epoch seconds, to the millisecond, when its task handles it."""
    millis = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis"))
    return df.withColumn(INGEST_TS, millis.cast("double") / F.lit(1000.0))


def encode_messages(indexed: DataFrame, index: str = ROW_INDEX) -> DataFrame:
    """Position and one JSON object per row: every column, the send time and the position.

    Rows that have no send time yet get one.  Nulls are written as JSON null, never omitted.
    """
    if INGEST_TS not in indexed.columns:
        indexed = stamp_send_time(indexed)
    body = [F.col(f"`{c}`") for c in indexed.columns if c not in (index, INGEST_TS)]
    payload = F.struct(*body, F.col(INGEST_TS), F.col(index))
    return indexed.select(index, F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def publish_summary(sent: DataFrame, skip: int = 0, index: str = ROW_INDEX) -> DataFrame:
    """Messages sent, first and last position and the next skip, from the sent positions."""
    stats = sent.agg(F.count(F.lit(1)).alias("messages_sent"), F.min(index).alias("first_index"), F.max(index).alias("last_index"))
    return stats.select(
        "messages_sent",
        "first_index",
        "last_index",
        F.coalesce(F.col("last_index") + 1, F.lit(skip)).cast("bigint").alias("next_skip"),
    )


def message_text(value: str = "value") -> Column:
    """The message value as UTF-8 text, invalid bytes replaced."""
    return utf8_text(value)


def decode_messages(messages: DataFrame, schema: T.StructType = UNIFIED_SCHEMA, keep: tuple[str, ...] = ("topic_partition", "message_offset")) -> DataFrame:
    """Kept message columns, then one column per schema field decoded from the value.

    An unreadable or null value gives null in every field; a field that is
    absent, null or of the wrong JSON type is null by itself.  Keys match
    case-sensitively and unknown keys are ignored.
    """
    return decode_json(messages, message_text(), schema, keep)


_NUMERIC_FIELDS = (FLOW_ID, *FEATURE_COLUMNS)


def _present(v: Column) -> Column:
    """Key present with a non-null JSON value."""
    return v.isNotNull() & ~F.is_variant_null(v)


def classify_messages(
    messages: DataFrame, schema: T.StructType = UNIFIED_SCHEMA, keep: tuple[str, ...] = ("topic_partition", "message_offset")
) -> DataFrame:
    """Kept message columns, reason, the raw value and the decoded fields of every message.

    ``reason`` says why a message cannot become a flow row, or is null when it
    can.  In order: 'null_value', 'invalid_utf8', 'malformed_json' (not a JSON
    object), 'missing_label' (no string under 'label'), 'bad_type' (a non-null
    key field of the wrong JSON type: numbers for the id and the features, a
    string for the capture file).
    """
    checked = T.StructType([T.StructField(n, T.VariantType()) for n in (*_NUMERIC_FIELDS, "capture_file", LABEL)])
    staged = messages.select(
        *keep, "value",
        F.is_valid_utf8(F.col("value").cast("string")).alias("_utf8"),
        json_object_text(utf8_text("value")).alias("_text"),
    )
    staged = staged.select(
        *keep, "value", "_utf8",
        F.col("_text").isNotNull().alias("_object"),
        F.from_json("_text", checked).alias("_checked"),
        F.from_json("_text", lenient_schema(schema)).alias("_parsed"),
    )
    fields = F.col("_checked")
    bad = F.lit(False)
    for name in _NUMERIC_FIELDS:
        v = fields.getField(name)
        bad = bad | (_present(v) & ~is_json_number(v))
    cf = fields.getField("capture_file")
    bad = bad | (_present(cf) & ~is_json_string(cf))
    label = fields.getField(LABEL)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_utf8"), F.lit("invalid_utf8"))
        .when(~F.col("_object"), F.lit("malformed_json"))
        .when(~F.coalesce(is_json_string(label), F.lit(False)), F.lit("missing_label"))
        .when(bad, F.lit("bad_type"))
    )
    return staged.select(*keep, reason.alias("reason"), "value", *[typed_field(F.col("_parsed"), f) for f in schema.fields])


def envelope(messages: DataFrame) -> DataFrame:
    """Partition, offset and the replay envelope of readable messages, strictly typed.

    _dataset_row_index and flow_id are kept only when they are JSON integers,
    _ingest_ts only when it is a JSON number.
    """
    fields = T.StructType([T.StructField(n, T.VariantType()) for n in (ROW_INDEX, INGEST_TS, FLOW_ID)])
    staged = messages.select("topic_partition", "message_offset", parse_object(message_text(), fields).alias("_env"))
    idx, ts, fid = (F.col("_env").getField(n) for n in (ROW_INDEX, INGEST_TS, FLOW_ID))
    return staged.select(
        "topic_partition",
        "message_offset",
        F.when(is_json_integer(idx), F.try_variant_get(idx, "$", "bigint")).alias(ROW_INDEX),
        F.when(is_json_number(ts), F.try_variant_get(ts, "$", "double")).alias(INGEST_TS),
        F.when(is_json_integer(fid), F.try_variant_get(fid, "$", "bigint")).alias(FLOW_ID),
    )


def dedupe_resent(messages: DataFrame) -> DataFrame:
    """One message per replay position: the earliest send, ties by partition then offset.

    A min over a struct is a declarative aggregate, so each task pre-combines
    its messages per position before the shuffle.
    """
    env = keep_computed(envelope(messages), F.col(ROW_INDEX).isNotNull())
    order = F.struct(
        F.col(INGEST_TS).isNull().alias("no_ts"), F.col(INGEST_TS).alias("ts"),
        F.col("topic_partition").alias("p"), F.col("message_offset").alias("o"), F.col(FLOW_ID).alias("f"),
    )
    first = env.groupBy(ROW_INDEX).agg(F.min(order).alias("m"))
    return first.select(
        ROW_INDEX,
        F.col("m.p").alias("topic_partition"),
        F.col("m.o").alias("message_offset"),
        F.col("m.f").alias(FLOW_ID),
        F.col("m.ts").alias(INGEST_TS),
    )


def coverage_runs(messages: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Maximal runs of consecutive positions with equal delivery counts, gaps included as 0.

    Positions are counted once (partial aggregation), then processed in blocks
    of ``block_rows`` positions: windows inside a block find each position's
    predecessor and the start of its run, and a small per-block table carries
    the predecessor and the latest run start across block edges.  Runs are
    closed by a grouping on their start, pre-combined in every task, so a run
    covering most positions never lands in one task.
    """
    env = keep_computed(envelope(messages), F.col(ROW_INDEX).isNotNull())
    counts = env.groupBy(F.col(ROW_INDEX).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    # Three branches read the counts; a reliable checkpoint (one row of two
    # longs per position, in the session's checkpoint folder) spares parsing
    # every message three times.
    shared_dir(messages.sparkSession)
    counts = counts.checkpoint(eager=True)
    counts = counts.withColumn("b", F.floor(F.col("p") / F.lit(block_rows)))
    in_block = Window.partitionBy("b").orderBy("p")
    counts = counts.withColumns({"lp": F.lag("p").over(in_block), "lc": F.lag("c").over(in_block)})

    blocks = counts.groupBy("b").agg(F.max_by(F.struct("p", "c"), "p").alias("last"))
    prior = Window.orderBy("b")
    blocks = blocks.select("b", F.lag("last").over(prior).alias("prev_last"))
    rows = counts.join(blocks, "b").select(
        "p", "c", "b",
        F.coalesce("lp", "prev_last.p").alias("pp"),
        F.coalesce("lc", "prev_last.c").alias("pc"),
    )
    starts = rows.withColumn(
        "s",
        F.when(F.col("pp").isNull() | (F.col("pp") != F.col("p") - 1) | (F.col("pc") != F.col("c")), F.col("p")),
    )
    running = Window.partitionBy("b").orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    starts = starts.withColumn("rs", F.max("s").over(running))
    block_starts = starts.groupBy("b").agg(F.max("s").alias("ms"))
    carried = block_starts.select("b", F.max("ms").over(prior.rowsBetween(Window.unboundedPreceding, -1)).alias("carry"))
    tagged = starts.join(carried, "b").withColumn("run_start", F.coalesce("rs", "carry"))
    delivered = tagged.groupBy("run_start").agg(F.max("p").alias("run_end"), F.first("c").alias("deliveries"))
    gaps = rows.where(F.col("pp").isNotNull() & (F.col("pp") < F.col("p") - 1)).select(
        (F.col("pp") + 1).alias("run_start"), (F.col("p") - 1).alias("run_end"), F.lit(0).cast("bigint").alias("deliveries")
    )
    return delivered.select("run_start", "run_end", F.col("deliveries").cast("bigint")).unionByName(gaps)


def audit_messages(messages: DataFrame, n: int = 3) -> DataFrame:
    """The n messages with the lowest (partition, offset), with label, port and send time.

    ``total_messages`` counts every message, unreadable ones included; it is a
    scalar subquery, so no join is planned.  Rows come out in (partition,
    offset) order from the top-k itself, with no second sort.
    """
    total = messages.select(F.count(F.lit(1))).scalar()
    first = messages.orderBy("topic_partition", "message_offset").limit(n)
    fields = T.StructType([T.StructField(k, T.VariantType()) for k in (LABEL, "destination_port", INGEST_TS)])
    staged = first.select("topic_partition", "message_offset", parse_object(utf8_text("value"), fields).alias("_m"))
    label, port, ts = (F.col("_m").getField(k) for k in (LABEL, "destination_port", INGEST_TS))
    return staged.select(
        "topic_partition",
        "message_offset",
        F.when(is_json_string(label), F.variant_get(label, "$", "string")).alias(LABEL),
        F.when(is_json_integer(port), F.try_variant_get(port, "$", "int")).alias("destination_port"),
        F.when(is_json_number(ts), F.try_variant_get(ts, "$", "double")).alias("ingest_ts"),
        total.alias("total_messages"),
    )


def _timed(messages: DataFrame) -> DataFrame:
    """Partition, broker time (also as epoch seconds) and the numeric send time of each message."""
    fields = T.StructType([T.StructField(INGEST_TS, T.VariantType())])
    staged = messages.select(
        "topic_partition", "broker_ts", parse_object(message_text(), fields).getField(INGEST_TS).alias("_ts")
    )
    return staged.select(
        "topic_partition",
        "broker_ts",
        (F.unix_micros("broker_ts") / F.lit(1_000_000.0)).alias("_broker_s"),
        F.when(is_json_number(F.col("_ts")), F.try_variant_get("_ts", "$", "double")).alias(INGEST_TS),
    )


def replay_lag(messages: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per topic partition and broker hour: delay between send time and broker time.

    Only messages with a numeric ``_ingest_ts`` are timed.  Columns:
    messages, mean and max lag in seconds, and how many arrived more than
    ``late_after_seconds`` after they were sent.  Partial aggregation keeps a
    busy partition-hour from landing in one task.
    """
    timed = _timed(messages)
    lag = F.col("_broker_s") - F.col(INGEST_TS)
    return (
        keep_computed(timed, F.col(INGEST_TS).isNotNull())
        .groupBy("topic_partition", F.date_trunc("hour", "broker_ts").alias("broker_hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            F.count_if(lag > F.lit(late_after_seconds)).alias("late_messages"),
        )
    )
