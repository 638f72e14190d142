"""Publish raw tracking events to the topic: the first of the two scheduled jobs."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from jobtally.functions.times import INITIAL_WATERMARK, from_micros, loose_time
from jobtally.operators.events import valid_events
from jobtally.operators.messages import (
    NORMALIZED_FORMAT,
    PLAIN_FORMAT,
    MessageFormat,
    encode_events,
    with_payload,
)
from jobtally.sources.datasets import read_table
from jobtally.sources.journal import Journal
from jobtally.sources.scratch import create_scratch_folder
from jobtally.sources.sizes import repartition_small_input
from jobtally.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)


class PublishReport(NamedTuple):
    """A run's starting watermark, number of messages sent, and latest published event time."""

    mark: datetime
    messages: int
    latest: datetime | None


def filter_publishable(
    tracking: DataFrame, mark: datetime = INITIAL_WATERMARK
) -> DataFrame:
    """Return events of any type with a job ID and a timestamp after ``mark``.

    ISO timestamp variants are also accepted.
    """
    return valid_events(tracking, mark, read_time=loose_time)


def publish(
    tracking: DataFrame,
    topic: Topic,
    mark: datetime = INITIAL_WATERMARK,
    message_format: MessageFormat = PLAIN_FORMAT,
) -> PublishReport:
    """Send every event after ``mark`` to ``topic``; if there are none, leave the topic untouched.

    The check for new events stops at the first match, and metrics are observed during the write,
    so the source is scanned in full only once.
    """
    events = filter_publishable(tracking, mark)
    if events.isEmpty():
        log.info("nothing to publish after %s", mark)
        return PublishReport(mark, 0, None)
    observation = Observation()
    payload_columns = [
        name for name in message_format.payload.names if name in events.columns
    ]
    projected = repartition_small_input(events).select("event_time", *payload_columns)
    observed = projected.observe(
        observation,
        count("*").alias("messages"),
        F.max(unix_micros("event_time")).alias("latest"),
    )
    topic.send(encode_events(observed, message_format))
    report = PublishReport(
        mark, observation.get["messages"], from_micros(observation.get["latest"])
    )
    log.info("published %d messages up to %s", report.messages, report.latest)
    return report


def publish_new(
    tracking: DataFrame,
    topic: Topic,
    state_folder: str,
    message_format: MessageFormat = PLAIN_FORMAT,
    first_mark: datetime = INITIAL_WATERMARK,
) -> PublishReport:
    """Publish from the watermark in ``state_folder``, then advance it to the latest event sent.

    Delivery is at-least-once: the watermark is saved only after the messages are written, so a
    crash in between causes duplicates but never skips messages.
    """
    journal = Journal(topic.spark, state_folder)
    saved_watermark = journal.state.get("mark")
    watermark = (
        datetime.fromisoformat(saved_watermark) if saved_watermark else first_mark
    )
    report = publish(tracking, topic, watermark, message_format)
    if report.latest:
        journal.save(mark=report.latest.isoformat())
    return report


def read_published_messages(
    topic: Topic, message_format: MessageFormat = PLAIN_FORMAT
) -> DataFrame:
    """Return the key and payload fields of every message in ``topic``, as a consumer sees them."""
    payload_schema = message_format.payload
    return with_payload(topic.read(), payload_schema).select(
        "msg_key", *payload_schema.names
    )


def summarize_messages_by_job(messages: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the message count and event time range per job, for reconciling a run."""
    return (
        with_payload(messages)
        .withColumn("event_time", loose_time("ts"))
        .groupBy(*extra_keys, "job_id")
        .agg(
            count("*").alias("messages"),
            F.min("event_time").alias("first_ts"),
            F.max("event_time").alias("last_ts"),
        )
    )


def _publish_dataset(
    spark: SparkSession, data_dir: str, message_format: MessageFormat
) -> DataFrame:
    topic = FolderTopic(spark, f"{create_scratch_folder(spark)}/topic", partitions=None)
    publish(
        read_table(spark, data_dir, "tracking"),
        topic,
        INITIAL_WATERMARK,
        message_format,
    )
    return read_published_messages(topic, message_format)


def publish_tracking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw events as keyed JSON messages, preserving their original timestamp strings."""
    return _publish_dataset(spark, data_dir, PLAIN_FORMAT)


def publish_normalized_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw events with ISO timestamps normalized so that the loader can parse them all."""
    return _publish_dataset(spark, data_dir, NORMALIZED_FORMAT)
