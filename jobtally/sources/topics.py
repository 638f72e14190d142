"""Message topics, backed by Kafka or emulated with a Parquet folder.

Both are read as ``TOPIC_MESSAGE_SCHEMA`` and written from ``msg_key`` and ``msg_value``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from jobtally.operators.positions import assign_partition_offsets
from jobtally.session import use_utc
from jobtally.sources.schemas import TOPIC_MESSAGE_SCHEMA
from jobtally.sources.scratch import staging_folder
from jobtally.sources.tables import ParquetTable, create_empty_df

log = logging.getLogger(__name__)

# Number of partitions per topic, unless a job overrides it.
DEFAULT_NUM_PARTITIONS = 8


class Topic(Protocol):
    """A log of keyed text messages."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all messages from the start of the topic."""

    def read_stream(self, **options: str) -> DataFrame:
        """Stream messages from the start of the topic, then as they arrive."""

    def send(self, messages: DataFrame) -> None:
        """Append ``messages`` from all executors in parallel."""

    def send_stream(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of ``messages``."""


class FolderTopic:
    """A topic backed by a folder of Parquet files.

    :meth:`send` assigns each message a permanent partition and offset. The ``partitions`` count
    must stay the same for the life of the folder. Pass None to skip the assignment for a topic that
    is only used for loads. Write to a folder with either :meth:`send` or a single stream: a
    streaming sink logs its committed files, and readers then see only those. Streamed messages have
    no partition or offset.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int | None = DEFAULT_NUM_PARTITIONS,
    ):
        self._table = ParquetTable(spark, path, TOPIC_MESSAGE_SCHEMA)
        self._partitions = partitions
        self.spark = spark
        self.path = self._table.path

    def read(self) -> DataFrame:
        """Read all messages; return an empty DataFrame if nothing has been sent yet."""
        if not self._table.exists():
            return create_empty_df(self.spark, TOPIC_MESSAGE_SCHEMA)
        return self._table.read()

    def read_stream(self, **options: str) -> DataFrame:
        """Stream messages as files arrive."""
        return self._table.read_stream(**options)

    def send(self, messages: DataFrame) -> None:
        """Append ``messages`` as new files, continuing from the current end offsets."""
        if not self._partitions:
            self._table.append(_with_arrival_timestamp(messages))
            return
        with staging_folder(self.spark) as staging:
            start_offsets = self.end_offsets()
            with_offsets = assign_partition_offsets(
                _with_arrival_timestamp(messages), start_offsets, staging
            )
            self._table.append(with_offsets)
            log.info(
                "the partitions of %s now end at %s",
                self.path,
                _get_end_offsets(with_offsets, start_offsets),
            )

    def end_offsets(self) -> list[int]:
        """Return the next offset to be assigned in each partition."""
        return _get_end_offsets(self.read(), [0] * (self._partitions or 0))

    def send_stream(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each message exactly once, even across restarts."""
        return (
            _with_arrival_timestamp(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


def _get_end_offsets(messages: DataFrame, default_offsets: list[int]) -> list[int]:
    end_offsets = dict(
        messages.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
    )
    return [
        end_offsets.get(partition, default)
        for partition, default in enumerate(default_offsets)
    ]


def _with_arrival_timestamp(messages: DataFrame) -> DataFrame:
    return messages.select(
        current_timestamp().alias("msg_time"), "msg_key", "msg_value"
    )


class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once: a retried task resends its messages. To avoid double counting,
    publish with event keys and load with ``once_per_key``.
    """

    FORMAT = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = use_utc(spark)
        connection_options = {
            **(options or {}),
            "kafka.bootstrap.servers": bootstrap_servers,
        }
        self._write_options = {**connection_options, "topic": name}
        # Messages are keyed by job, so partitions can be heavily skewed.
        # minPartitions splits a large partition across tasks by offset range.
        self._read_options = {
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            "startingOffsets": "earliest",
            **connection_options,
            "subscribe": name,
        }

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return _from_kafka_records(
            self.spark.read.load(format=self.FORMAT, **self._read_options)
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Stream messages as they arrive, with ``options`` such as ``maxOffsetsPerTrigger``."""
        reader = self.spark.readStream.format(self.FORMAT)
        return _from_kafka_records(
            reader.options(**{**self._read_options, **options}).load()
        )

    def send(self, messages: DataFrame) -> None:
        """Append ``messages``."""
        _to_kafka_records(messages).write.save(
            format=self.FORMAT, mode="append", **self._write_options
        )

    def send_stream(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of ``messages``."""
        return (
            _to_kafka_records(messages)
            .writeStream.format(self.FORMAT)
            .options(**self._write_options)
        )


def _from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        col("timestamp").alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def _to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(col("msg_key").alias("key"), col("msg_value").alias("value"))
