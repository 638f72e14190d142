"""Streaming publish and load jobs. Checkpoints replace the watermark, so late rows are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import DataStreamWriter

from jobtally.operators.facts import compact_facts
from jobtally.operators.messages import (
    KEYED_FORMAT,
    MessageFormat,
    encode_events,
    message_events,
)
from jobtally.operators.rollup import GRAIN, MEASURES, ROLLUP_INPUT_COLUMNS, stage_facts
from jobtally.plans.publish import filter_publishable, read_published_messages
from jobtally.sources.datasets import open_dataset_table, stream_table
from jobtally.sources.fact_tables import FolderFactTable, FactTable
from jobtally.sources.scratch import create_scratch_folder
from jobtally.sources.tables import MicroBatchId, Table
from jobtally.sources.topics import FolderTopic, Topic
from jobtally.streaming.runner import (
    rebuild_batch_state,
    drain,
    deduplicate_stream,
    for_each_batch,
)


def publish_stream(
    tracking: DataFrame, topic: Topic, message_format: MessageFormat = KEYED_FORMAT
) -> DataStreamWriter:
    """Publish tracking rows with a job and a parseable timestamp to ``topic`` as they arrive."""
    return topic.send_stream(
        encode_events(filter_publishable(tracking), message_format)
    )


def load_stream(
    messages: DataFrame, facts: FactTable, jobs: Table, once_per_key: bool = False
) -> DataStreamWriter:
    """Append each micro-batch's partial hourly facts, with companies as of processing time.

    With ``once_per_key``, valid events are deduplicated by key, regardless of how they are
    serialized or how far apart they arrive. Events without a key are never deduplicated.
    """

    def append_batch(
        batch_df: DataFrame, batch_id: MicroBatchId, staging_dir: str
    ) -> None:
        if facts.has_applied(batch_id):
            rebuild_batch_state(batch_df)
            return
        events = batch_df if once_per_key else message_events(batch_df)
        staged = stage_facts(events, jobs.read(), staging_dir)
        if staged.size:
            facts.append(staged.rows, batch_id)

    payloads = messages.select("msg_value")
    return for_each_batch(
        _deduplicate_events(payloads) if once_per_key else payloads, append_batch
    )


def _deduplicate_events(messages: DataFrame) -> DataFrame:
    """Decode, then deduplicate, so state holds only keys and malformed copies can't mask valid ones."""
    events = message_events(messages, payload=KEYED_FORMAT.payload).select(
        "create_time", *ROLLUP_INPUT_COLUMNS
    )
    key_is_null = isnull("create_time")
    return deduplicate_stream(events.filter(~key_is_null), "create_time").unionByName(
        events.filter(key_is_null)
    )


def stream_publish_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each tracking row to a topic once, with its key, and return the published messages."""
    folder = create_scratch_folder(spark)
    topic = FolderTopic(spark, f"{folder}/topic")
    drain(
        publish_stream(stream_table(spark, data_dir, "tracking"), topic),
        f"{folder}/checkpoint",
    )
    return read_published_messages(topic, KEYED_FORMAT).select(
        "create_time", "msg_key", *KEYED_FORMAT.payload.names[1:]
    )


def stream_load_hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty fact table and return the compacted facts."""
    folder = create_scratch_folder(spark)
    facts = FolderFactTable(spark, f"{folder}/facts", by_day=False)
    messages = stream_table(spark, data_dir, "topic_messages")
    writer = load_stream(messages, facts, open_dataset_table(spark, data_dir, "jobs"))
    drain(writer, f"{folder}/checkpoint")
    return compact_facts(facts.read()).select(*GRAIN, "company_id", *MEASURES)
