"""Topic health audits: missing offsets and late-arriving events dropped by the loader."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    min_by,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_date,
    try_subtract,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.functions.times import period_start
from jobtally.operators.events import CLICK, event_day, is_event_type, spend_where
from jobtally.operators.messages import message_events
from jobtally.operators.positions import require_partition_offsets
from jobtally.operators.skew import join_dimension
from jobtally.sources.datasets import read_table
from jobtally.sources.scratch import materialize
from jobtally.sources.sizes import materialize_with_size


def compute_late_event_losses(
    messages: DataFrame,
    load_interval: timedelta = timedelta(minutes=1),
    allowed_lateness: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Compute losses per event day for a strict-watermark loader run every ``load_interval``.

    An event is lost if an earlier run already loaded one with the same or a later event time.
    ``lost_within_hour`` counts the lost events that fall within ``allowed_lateness``.
    """
    run = period_start("msg_time", load_interval).alias("run")
    events = materialize(
        message_events(messages).select(run, "event_time", "custom_track", "bid")
    )
    event_time = col("event_time")
    watermark = col("mark")
    is_late = event_time <= watermark
    return (
        join_dimension(
            events,
            materialize_with_size(_compute_watermarks_by_run(events)),
            ["run"],
            like=events,
        )
        .groupBy(event_day())
        .agg(
            count("*").alias("events"),
            count_if(is_late).alias("lost"),
            count_if(event_time == watermark).alias("lost_tied"),
            count_if(is_late & (event_time > watermark - lit(allowed_lateness))).alias(
                "lost_within_hour"
            ),
            spend_where(is_late & is_event_type(CLICK)).alias("lost_spend"),
        )
    )


def _compute_watermarks_by_run(events: DataFrame) -> DataFrame:
    """Return the latest event time of all prior runs, via a running max within and across days."""
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    runs = events.groupBy("run").agg(F.max("event_time").alias("latest"))
    runs = runs.withColumn("day", to_date("run"))
    days = (
        runs.groupBy("day")
        .agg(F.max("latest").alias("latest"))
        .select(
            "day",
            F.max("latest").over(preceding_rows.orderBy("day")).alias("before_today"),
        )
    )
    intraday_max = F.max("latest").over(
        preceding_rows.partitionBy("day").orderBy("run")
    )
    return runs.join(days, "day").select(
        "run", greatest("before_today", intraday_max).alias("mark")
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report messages, redeliveries, offset gaps and the most frequent key per topic partition."""
    return (
        _compute_offset_coverage(require_partition_offsets(messages))
        .join(_get_top_keys(messages), "msg_partition", "left")
        .withColumn("top_key_messages", or_zero("top_key_messages"))
    )


def _compute_offset_coverage(messages: DataFrame) -> DataFrame:
    """Count contiguous offset ranges without sorting a partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. A range starts at every set bit
    whose preceding bit is clear; for a word's lowest bit, that is the previous word's highest bit.
    """
    bitmaps = messages.groupBy(
        "msg_partition", shiftright("msg_offset", 6).alias("word")
    ).agg(
        bit_or(expr("shiftleft(1L, CAST(msg_offset & 63 AS int))")).alias("bits"),
        count("*").alias("rows"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    bitmaps = materialize(bitmaps)
    carry_bits = bitmaps.select(
        "msg_partition",
        (col("word") + 1).alias("word"),
        shiftrightunsigned("bits", 63).alias("bit_below"),
    )
    preceding_bits = shiftleft("bits", 1).bitwiseOR(or_zero(col("bit_below")))
    range_starts = col("bits").bitwiseAND(bitwise_not(preceding_bits))
    totals = (
        bitmaps.join(carry_bits, ["msg_partition", "word"], "left")
        .groupBy("msg_partition")
        .agg(
            *sum_columns("rows"),
            F.sum(bit_count("bits")).alias("messages"),
            F.sum(bit_count(range_starts)).alias("stretches"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
    )
    return totals.select(
        "msg_partition",
        "messages",
        (col("rows") - col("messages")).alias("redelivered"),
        "first_offset",
        "last_offset",
        (col("stretches") - 1).alias("gaps"),
        (try_subtract("last_offset", "first_offset") - col("messages") + 1).alias(
            "missing_offsets"
        ),
    )


def _get_top_keys(messages: DataFrame) -> DataFrame:
    return (
        messages.filter(col("msg_key").isNotNull())
        .groupBy("msg_partition", "msg_key")
        .agg(count_distinct("msg_offset").alias("messages"))
        .groupBy("msg_partition")
        .agg(
            min_by("msg_key", struct(-col("messages"), "msg_key")).alias("top_key"),
            F.max("messages").alias("top_key_messages"),
        )
    )


def late_event_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the events and spend dropped by the watermark when the loader runs every minute."""
    return compute_late_event_losses(read_table(spark, data_dir, "topic_messages"))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic partition for missing offsets, redelivered rows and key skew."""
    return audit_partitions(read_table(spark, data_dir, "topic_messages"))
