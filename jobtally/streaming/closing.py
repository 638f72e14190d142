"""Immutable, append-only hourly facts for billing."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    lit,
    max_by,
    timestamp_add,
    to_timestamp,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from jobtally.functions.times import (
    INITIAL_WATERMARK,
    from_micros,
    hour_start,
    to_micros,
)
from jobtally.operators.events import KNOWN_EVENT_TYPES, is_event_type
from jobtally.operators.messages import message_events
from jobtally.operators.rollup import (
    FACT_SOURCE,
    GRAIN,
    MEASURES,
    merge_partial_aggregates,
    aggregate_hourly_measures,
    with_company,
)
from jobtally.sources.datasets import open_dataset_table, read_table, stream_table
from jobtally.sources.fact_tables import FolderFactTable
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import FACT_SCHEMA
from jobtally.sources.scratch import materialize, create_scratch_folder
from jobtally.sources.tables import MicroBatchId, Table
from jobtally.sources.topics import DEFAULT_NUM_PARTITIONS
from jobtally.streaming.runner import drain, for_each_batch


class HourlyWindowFinalizer:
    """Keeps each hourly window open until ``lateness`` after its end, then appends it to ``final``.

    The watermark uses broker arrival time, so that one event with a bad timestamp cannot close
    every window. An event that arrives after its window has closed, or more than ``lateness``
    before it starts, goes to ``corrections``. As a result, ``open`` holds at most a few hours, and
    the three tables together always account for all events.

    A window closes only once the slowest partition has passed it, so consumer lag does not affect
    the result. The topic's ``partitions`` are tracked from the start, and any others from their
    first message. A partition with no messages for ``idle_batches`` consecutive batches is
    considered idle and no longer holds back the watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        jobs: Table,
        lateness: timedelta = timedelta(hours=2),
        partitions: Collection[int] = range(DEFAULT_NUM_PARTITIONS),
        idle_batches: int = 60,
    ):
        self.open = FolderTable(spark, f"{folder}/open", FACT_SCHEMA).create()
        self.final = FolderFactTable(spark, f"{folder}/final", by_day=False)
        self.corrections = FolderFactTable(spark, f"{folder}/corrections", by_day=False)
        self._jobs = jobs
        self._lateness = lateness
        self._partitions = partitions
        self._idle_batches = idle_batches

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the three tables from a stream of topic messages."""
        projected = messages.select("msg_partition", "msg_time", "msg_value")
        return for_each_batch(projected, self._advance)

    def read(self) -> DataFrame:
        """Return the union of the three tables, with ``status`` identifying the source table."""
        corrections = _merge_partial_facts(self.corrections.read())
        facts_by_status = {
            "final": self.final.read(),
            "open": self.open.read(),
            "correction": corrections,
        }
        labelled = [
            df.select(*GRAIN, lit(status).alias("status"), "company_id", *MEASURES)
            for status, df in facts_by_status.items()
        ]
        return reduce(DataFrame.unionByName, labelled)

    def _on_time(self) -> Column:
        since_start = col("msg_time") - hour_start("event_time")
        closes_after = timedelta(hours=1) + self._lateness
        return (since_start >= lit(-self._lateness)) & (since_start < lit(closes_after))

    def _advance(
        self, messages: DataFrame, batch_id: MicroBatchId, staging_dir: str
    ) -> None:
        # The open table is committed last, so a replay sees the same state as the first attempt.
        if self.open.has_applied(batch_id):
            return
        known_events = message_events(messages).filter(
            is_event_type(*KNOWN_EVENT_TYPES)
        )
        events = known_events.withColumn("on_time", self._on_time())
        hourly = aggregate_hourly_measures(
            events, also_by=["on_time"], updated_at=F.max("event_time")
        )
        new_facts = with_company(
            materialize(hourly, staging_dir), self._jobs.read(), stored=True
        )
        new_facts = new_facts.withColumn("sources", lit(FACT_SOURCE))
        progress = self._progress(messages)
        active_times = [
            latest for latest, idle in progress.values() if idle < self._idle_batches
        ]
        cutoff = from_micros(min(active_times, default=0)) - self._lateness
        old_watermark = self.open.saved_mark() or INITIAL_WATERMARK
        new_watermark = max(
            old_watermark, cutoff.replace(minute=0, second=0, microsecond=0)
        )
        is_accepted = col("on_time") & ~_starts_before(old_watermark)
        pending = _merge_partial_facts(
            self.open.read().unionByName(
                new_facts.filter(is_accepted).select(FACT_SCHEMA.names)
            )
        )
        if not self.corrections.has_applied(batch_id):
            self.corrections.append(
                new_facts.filter(~is_accepted).select(FACT_SCHEMA.names), batch_id
            )
        if not self.final.has_applied(batch_id) and new_watermark > old_watermark:
            self.final.append(pending.filter(_starts_before(new_watermark)), batch_id)
        open_facts = pending.filter(~_starts_before(new_watermark))
        self.open.replace(
            open_facts, batch=batch_id, mark=new_watermark, progress=progress
        )

    def _progress(self, messages: DataFrame) -> dict[str, tuple[int, int]]:
        """Return each partition's latest arrival time and number of consecutive idle batches."""
        initial = (to_micros(INITIAL_WATERMARK), 0)
        previous = dict.fromkeys(map(str, self._partitions), initial) | self.open.note(
            "progress", {}
        )
        progress = {key: (latest, idle + 1) for key, (latest, idle) in previous.items()}
        timestamped = messages.filter(isnotnull("msg_time"))
        latest_arrivals = timestamped.groupBy("msg_partition").agg(
            F.max(unix_micros("msg_time"))
        )
        for partition, latest in latest_arrivals.collect():
            progress[str(partition)] = (
                max(latest, previous.get(str(partition), initial)[0]),
                0,
            )
        return progress


def _starts_before(cutoff: datetime) -> Column:
    return timestamp_add("HOUR", "hours", to_timestamp("dates")) < lit(cutoff)


def _merge_partial_facts(facts: DataFrame) -> DataFrame:
    latest_company = max_by("company_id", "updated_at").alias("company_id")
    merged = merge_partial_aggregates(
        facts, latest_company, F.max("updated_at").alias("updated_at")
    )
    return merged.withColumn("sources", lit(FACT_SOURCE))


def stream_close_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into finalized hourly facts, open windows and late corrections."""
    folder = create_scratch_folder(spark)
    partition_ids = read_table(spark, data_dir, "topic_messages").agg(
        collect_set("msg_partition")
    )
    jobs = open_dataset_table(spark, data_dir, "jobs")
    finalizer = HourlyWindowFinalizer(
        spark, f"{folder}/hours", jobs, partitions=partition_ids.first()[0]
    )
    drain(
        finalizer.writer(stream_table(spark, data_dir, "topic_messages")),
        f"{folder}/checkpoint",
    )
    return finalizer.read()
