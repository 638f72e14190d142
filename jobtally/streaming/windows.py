"""Streaming windowed aggregations, stored in tables that are updated as late events arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import DataStreamWriter

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    KNOWN_EVENT_TYPES,
    METRIC_NAMES,
    click_spend,
    count_event_type,
    is_event_type,
)
from jobtally.operators.messages import message_events
from jobtally.sources.datasets import stream_table
from jobtally.sources.schemas import build_schema
from jobtally.sources.scratch import create_scratch_folder
from jobtally.sources.tables import MicroBatchId
from jobtally.streaming.changes import ChangeTable, latest_by
from jobtally.streaming.runner import (
    rebuild_batch_state,
    drain,
    for_each_batch,
    with_optional_watermark,
)

JOB_HOUR_SCHEMA = build_schema(
    """job_id bigint, window_start timestamp, window_end timestamp, clicks bigint,
    conversions bigint, qualified bigint, unqualified bigint, spend double, last_event timestamp"""
)
PUBLISHER_WINDOW_SCHEMA = build_schema(
    """publisher_id bigint, window_start timestamp, window_end timestamp, clicks bigint,
    conversions bigint, spend double"""
)


def _with_window_bounds(windowed: DataFrame) -> DataFrame:
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return windowed.withColumns(bounds).drop("window")


class HourlyJobAggregator:
    """Aggregates metrics per job over one-hour tumbling windows.

    ``table`` is the only state. Each micro-batch writes its deltas per window, however late the
    events are, and the deltas are summed on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = ChangeTable(
            spark, folder, JOB_HOUR_SCHEMA, _aggregate_by_job_and_hour
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the table from a stream of topic messages."""
        return for_each_batch(messages.select("msg_value"), self._add)

    def read(self) -> DataFrame:
        """Return one row per job and hour, including the hour still in progress."""
        return self.table.read()

    def _add(
        self, messages: DataFrame, batch_id: MicroBatchId, staging_dir: str
    ) -> None:
        if self.table.has_applied(batch_id):
            return
        events = message_events(messages).filter(is_event_type(*KNOWN_EVENT_TYPES))
        changes = events.groupBy("job_id", window("event_time", "1 hour")).agg(
            *[
                count_event_type(event_type).alias(name)
                for event_type, name in METRIC_NAMES.items()
            ],
            click_spend().alias("spend"),
            F.max("event_time").alias("last_event"),
        )
        self.table.upsert(_with_window_bounds(changes), batch_id)


def _aggregate_by_job_and_hour(changes: DataFrame) -> DataFrame:
    return changes.groupBy("job_id", "window_start", "window_end").agg(
        *sum_columns(*METRIC_NAMES.values(), "spend"),
        F.max("last_event").alias("last_event"),
    )


class PublisherTrafficAggregator:
    """Aggregates traffic per publisher over one-hour windows that slide every 15 minutes.

    There are 96 windows per publisher per day regardless of volume, so Spark's state store can hold
    them all. Set ``lateness`` to evict old windows anyway, which also drops late events.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta | None = None
    ):
        keep_latest = latest_by(["publisher_id", "window_start"])
        self.table = ChangeTable(spark, folder, PUBLISHER_WINDOW_SCHEMA, keep_latest)
        self._lateness = lateness

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the table from a stream of topic messages."""
        traffic_events = message_events(messages).filter(
            is_event_type(CLICK, CONVERSION)
        )
        events = with_optional_watermark(traffic_events, self._lateness)
        sliding_window = window("event_time", "1 hour", "15 minutes")
        windowed = events.groupBy(or_zero("publisher_id"), sliding_window).agg(
            count_event_type(CLICK).alias("clicks"),
            count_event_type(CONVERSION).alias("conversions"),
            click_spend().alias("spend"),
        )
        return for_each_batch(_with_window_bounds(windowed), self._store).outputMode(
            "update"
        )

    def read(self) -> DataFrame:
        """Return the current values of every window, including those still in progress."""
        return self.table.read()

    def _store(
        self, updates: DataFrame, batch_id: MicroBatchId, staging_dir: str
    ) -> None:
        if self.table.has_applied(batch_id):
            rebuild_batch_state(updates)
        else:
            self.table.upsert(updates, batch_id)


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return metrics per job over one-hour tumbling windows."""
    folder = create_scratch_folder(spark)
    aggregator = HourlyJobAggregator(spark, f"{folder}/hours")
    drain(
        aggregator.writer(stream_table(spark, data_dir, "topic_messages")),
        f"{folder}/checkpoint",
    )
    return aggregator.read()


def stream_sliding_publisher_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return traffic per publisher over one-hour sliding windows."""
    folder = create_scratch_folder(spark)
    aggregator = PublisherTrafficAggregator(spark, f"{folder}/windows")
    messages = stream_table(spark, data_dir, "topic_messages", spread=True)
    drain(aggregator.writer(messages), f"{folder}/checkpoint")
    return aggregator.read()
