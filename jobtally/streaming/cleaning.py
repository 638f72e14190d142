"""Streaming jobs that deduplicate topic messages and route invalid ones to a dead-letter table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, unhex, when
from pyspark.sql.streaming import DataStreamWriter

from jobtally.functions.numbers import sum_columns
from jobtally.functions.times import INITIAL_WATERMARK, hour_start
from jobtally.operators.messages import (
    ACCEPTED,
    decode_messages,
    message_events,
    classify_message,
)
from jobtally.sources.datasets import stream_table
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import TOPIC_MESSAGE_SCHEMA, build_schema
from jobtally.sources.scratch import materialize, create_scratch_folder
from jobtally.sources.tables import MicroBatchId
from jobtally.streaming.changes import ChangeTable
from jobtally.streaming.runner import (
    rebuild_batch_state,
    drain,
    deduplicate_stream,
    for_each_batch,
)

CLEAN_EVENT_SCHEMA = build_schema(
    """msg_value, event_time timestamp, job_id bigint, custom_track, bid double,
    campaign_id bigint, group_id bigint, publisher_id bigint"""
)
DEAD_LETTER_SCHEMA = build_schema(TOPIC_MESSAGE_SCHEMA, "outcome")
OUTCOME_COUNT_SCHEMA = build_schema("arrival_hour timestamp, outcome, messages bigint")


class Deduplicator:
    """Deduplicates messages by value, by default regardless of how far apart duplicates arrive.

    The state store holds one SHA-256 digest per valid event, and nothing for invalid messages.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta | None = None
    ):
        self._clean = FolderTable(spark, folder, CLEAN_EVENT_SCHEMA).create()
        self._lateness = lateness

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the first occurrence of each valid event in ``messages``."""
        events = message_events(messages.select("msg_value")).select(
            *CLEAN_EVENT_SCHEMA.names, unhex(sha2("msg_value", 256)).alias("digest")
        )
        deduplicated = deduplicate_stream(events, "digest", self._lateness)
        return for_each_batch(deduplicated.drop("digest"), self._append)

    def read(self) -> DataFrame:
        """Return the deduplicated events."""
        return self._clean.read()

    def _append(self, events: DataFrame, batch_id: MicroBatchId, staging: str) -> None:
        if self._clean.has_applied(batch_id):
            rebuild_batch_state(events)
        else:
            self._clean.append(events, batch_id)


class RejectMonitor:
    """Routes rejected messages to a dead-letter table and counts outcomes by arrival hour."""

    def __init__(self, spark: SparkSession, folder: str):
        self.dead_letters = FolderTable(
            spark, f"{folder}/dead_letters", DEAD_LETTER_SCHEMA
        ).create()
        self.table = ChangeTable(
            spark, f"{folder}/counts", OUTCOME_COUNT_SCHEMA, _sum_outcome_counts
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that records dead letters and outcome counts for a message stream."""
        return for_each_batch(messages, self._record)

    def read(self) -> DataFrame:
        """Return message counts by hour and outcome, with their share of the hourly total."""
        hourly_total = F.sum("messages").over(Window.partitionBy("arrival_hour"))
        return self.table.read().withColumn(
            "hour_share", col("messages") / hourly_total
        )

    def _record(
        self, messages: DataFrame, batch_id: MicroBatchId, staging: str
    ) -> None:
        outcomes = materialize(_classify_messages(messages), staging)
        if not self.dead_letters.has_applied(batch_id):
            rejected = outcomes.filter(col("outcome") != ACCEPTED)
            self.dead_letters.append(rejected.select("rejected.*", "outcome"), batch_id)
        if not self.table.has_applied(batch_id):
            counts = outcomes.groupBy("arrival_hour", "outcome").agg(
                count("*").alias("messages")
            )
            self.table.upsert(counts, batch_id)


def _classify_messages(messages: DataFrame) -> DataFrame:
    """Return each message's arrival hour and outcome, keeping the full message only if rejected."""
    classified = decode_messages(messages).withColumn(
        "outcome", classify_message(INITIAL_WATERMARK, "too_old")
    )
    return classified.select(
        hour_start("msg_time").alias("arrival_hour"),
        "outcome",
        when(col("outcome") != ACCEPTED, struct(*TOPIC_MESSAGE_SCHEMA.names)).alias(
            "rejected"
        ),
    )


def _sum_outcome_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("arrival_hour", "outcome").agg(*sum_columns("messages"))


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return its valid events with duplicates removed."""
    folder = create_scratch_folder(spark)
    job = Deduplicator(spark, f"{folder}/clean")
    messages = stream_table(spark, data_dir, "topic_messages", spread=True)
    drain(job.writer(messages), f"{folder}/checkpoint")
    return job.read()


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, dead-letter rejected messages, and count outcomes per hour."""
    folder = create_scratch_folder(spark)
    job = RejectMonitor(spark, f"{folder}/rejects")
    drain(
        job.writer(stream_table(spark, data_dir, "topic_messages")),
        f"{folder}/checkpoint",
    )
    return job.read()
