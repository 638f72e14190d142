"""Topic maintenance: decode messages, quarantine rejected ones, and remove duplicates."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from jobtally.operators.messages import ACCEPTED, decode_messages, classify_message
from jobtally.operators.positions import require_partition_offsets
from jobtally.sources.datasets import read_table, read_tables
from jobtally.sources.fact_tables import get_watermark
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import TOPIC_MESSAGE_SCHEMA, build_schema
from jobtally.sources.scratch import (
    materialize_with_metrics,
    staging_folder,
    create_scratch_folder,
)
from jobtally.sources.tables import ParquetTable

log = logging.getLogger(__name__)

DECODED_EVENT_SCHEMA = build_schema(
    """msg_partition int, msg_offset bigint, event_time timestamp, job_id bigint, custom_track,
    bid double, campaign_id bigint, group_id bigint, publisher_id bigint, source"""
)
QUARANTINED_MESSAGE_SCHEMA = build_schema(
    "msg_partition int, msg_offset bigint, reason, msg_key, msg_value, copies bigint"
)
DEDUPLICATED_MESSAGE_SCHEMA = build_schema(
    TOPIC_MESSAGE_SCHEMA, "sends bigint, copies bigint, last_msg_time timestamp"
)

_OUTCOMES = (ACCEPTED, "bad_json", "bad_ts", "no_job", "late", "unknown_kind")


def to_typed_events(messages: DataFrame) -> DataFrame:
    """Decode messages into typed events with offsets, flagging whether the key matches ``job_id``."""
    key_matches = coalesce(col("msg_key") == col("job_id").cast("string"), lit(False))
    return decode_messages(messages).select(
        *DECODED_EVENT_SCHEMA.names, key_matches.alias("key_matches")
    )


def with_reject_reason(messages: DataFrame, watermark: datetime) -> DataFrame:
    """Decode messages and add the ``reason`` a load from ``watermark`` rejects them, or ``ok``."""
    return decode_messages(messages).withColumn(
        "reason", classify_message(watermark, "late")
    )


def quarantine(
    messages: DataFrame, watermark: datetime, clean_path: str, rejected_path: str
) -> dict[str, int]:
    """Split ``messages`` into valid events and rejects, and return the count per reason.

    Both tables are overwritten. The topic is read once, so both reflect the same input snapshot.
    """
    clean_table = FolderTable(messages.sparkSession, clean_path, DECODED_EVENT_SCHEMA)
    rejected_table = FolderTable(
        messages.sparkSession, rejected_path, QUARANTINED_MESSAGE_SCHEMA
    )
    is_accepted = col("reason") == ACCEPTED
    classified = with_reject_reason(
        require_partition_offsets(messages), watermark
    ).select(
        *DECODED_EVENT_SCHEMA.names,
        "reason",
        *[
            when(~is_accepted, col(name)).alias(name)
            for name in ("msg_key", "msg_value")
        ],
    )
    count_exprs = {reason: count_if(col("reason") == reason) for reason in _OUTCOMES}
    with staging_folder(messages.sparkSession) as staging_dir:
        staged, counts = materialize_with_metrics(
            classified, staging_dir, **count_exprs
        )
        clean_table.replace(
            staged.filter(is_accepted).select(DECODED_EVENT_SCHEMA.names)
        )
        rejected_table.replace(
            staged.filter(~is_accepted)
            .groupBy("msg_partition", "msg_offset", "reason", "msg_key", "msg_value")
            .agg(count("*").alias("copies"))
        )
    log.info("messages per reason: %s", counts)
    return counts


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the earliest message per non-null value, with its send and delivery counts."""
    sends = (
        messages.filter(col("msg_value").isNotNull())
        .groupBy(TOPIC_MESSAGE_SCHEMA.names)
        .agg(count("*").alias("copies"))
    )
    arrival_order = struct("msg_time", "msg_partition", "msg_offset", "msg_key")
    return (
        sends.groupBy("msg_value")
        .agg(
            F.min(arrival_order).alias("first"),
            count("*").alias("sends"),
            F.sum("copies").alias("copies"),
            F.max("msg_time").alias("last_msg_time"),
        )
        .select("first.*", "msg_value", "sends", "copies", "last_msg_time")
    )


def write_deduplicated_messages(messages: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated messages to a new ``output_dir`` readable as a topic, and return them."""
    deduplicate_messages(messages).select(
        DEDUPLICATED_MESSAGE_SCHEMA.names
    ).write.parquet(output_dir)
    return ParquetTable(
        messages.sparkSession, output_dir, DEDUPLICATED_MESSAGE_SCHEMA
    ).read()


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw topic into typed events for inspection and replay, keeping every message."""
    return to_typed_events(read_table(spark, data_dir, "topic_messages"))


def quarantine_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that the next load would reject, each with its reason."""
    messages, facts = read_tables(spark, data_dir, "topic_messages", "hourly_facts")
    scratch_dir = create_scratch_folder(spark)
    quarantine(
        messages,
        get_watermark(facts),
        f"{scratch_dir}/clean",
        f"{scratch_dir}/quarantine",
    )
    return FolderTable(
        spark, f"{scratch_dir}/quarantine", QUARANTINED_MESSAGE_SCHEMA
    ).read()


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that the next load would accept or reject, by reason."""
    messages, facts = read_tables(spark, data_dir, "topic_messages", "hourly_facts")
    classified = with_reject_reason(messages, get_watermark(facts))
    return classified.groupBy("reason").agg(count("*").alias("messages"))


def dedup_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the topic without duplicates from resends and redeliveries."""
    messages = read_table(spark, data_dir, "topic_messages")
    deduplicated = write_deduplicated_messages(
        messages, f"{create_scratch_folder(spark)}/topic"
    )
    return deduplicated.select(
        "msg_partition", "msg_offset", *DEDUPLICATED_MESSAGE_SCHEMA.names[2:]
    )
