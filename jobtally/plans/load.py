"""Load the topic into the hourly fact table: the second of the two scheduled jobs."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobtally.errors import MissingTableError
from jobtally.functions.times import INITIAL_WATERMARK
from jobtally.operators.messages import (
    PLAIN_FORMAT,
    MessageFormat,
    deduplicate_events,
    message_events,
)
from jobtally.operators.rollup import FactBatch, stage_facts
from jobtally.plans.publish import PublishReport, publish, publish_new
from jobtally.sources.datasets import open_dataset_table, read_table, table_path
from jobtally.sources.fact_tables import FolderFactTable, FactTable
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import (
    FACT_SCHEMA,
    KEYED_EVENT_PAYLOAD_SCHEMA,
    TABLE_SCHEMAS,
    build_schema,
)
from jobtally.sources.scratch import staging_folder, create_scratch_folder
from jobtally.sources.tables import ParquetTable, Table, create_empty_df
from jobtally.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)

RELOADED_FACT_SCHEMA = build_schema(FACT_SCHEMA, "copies_dropped bigint")


class LoadReport(NamedTuple):
    """A load's old and new watermarks, appended row count, and whether the job table was missing."""

    mark: datetime
    new_mark: datetime
    appended: int
    jobs_missing: bool


def load(
    messages: DataFrame,
    facts: FactTable,
    jobs: Table,
    jobs_optional: bool = False,
    once_per_key: bool = False,
) -> LoadReport:
    """Append hourly facts for the ``messages`` with event times after the table's watermark.

    Messages that are malformed, lack a job ID or are not after the watermark are skipped. This
    includes late-arriving events, which the streaming loader and the backfill recover. The append
    commits atomically with the new watermark, so the load is safe to retry or rerun.

    With ``jobs_optional``, a missing job table leaves every company unknown; any other error
    reading it still fails the load. With ``once_per_key``, messages are deduplicated by event key.
    """
    watermark = facts.mark()
    jobs_df, jobs_missing = _read_jobs(jobs, jobs_optional)
    with staging_folder(facts.spark) as staging:
        if once_per_key:
            batch = _stage_deduplicated_facts(messages, jobs_df, watermark, staging)
        else:
            batch = stage_facts(message_events(messages, watermark), jobs_df, staging)
        if not batch.size:
            log.info("nothing to load after %s", watermark)
            return LoadReport(watermark, watermark, 0, jobs_missing)
        facts.append_load(
            batch.rows.select(FACT_SCHEMA.names), watermark, batch.updated_at
        )
    log.info("appended %d facts up to %s", batch.size, batch.updated_at)
    return LoadReport(watermark, batch.updated_at, batch.size, jobs_missing)


def reload_deduplicated(
    messages: DataFrame, jobs: DataFrame, target_path: str
) -> FolderTable:
    """Rebuild the fact table at ``target_path`` from an entire topic of keyed messages.

    Each event counts once, however often it was replayed; ``copies_dropped`` records the number
    of duplicates removed per fact row.
    """
    target = FolderTable(messages.sparkSession, target_path, RELOADED_FACT_SCHEMA)
    with staging_folder(target.spark) as staging:
        target.replace(
            _stage_deduplicated_facts(messages, jobs, INITIAL_WATERMARK, staging).rows
        )
    return target


def _stage_deduplicated_facts(
    messages: DataFrame, jobs: DataFrame, watermark: datetime, folder: str
) -> FactBatch:
    events = deduplicate_events(
        message_events(messages, watermark, KEYED_EVENT_PAYLOAD_SCHEMA)
    )
    return stage_facts(events, jobs, folder, col("weight"), also_sum=["copies_dropped"])


def _read_jobs(jobs: Table, optional: bool) -> tuple[DataFrame, bool]:
    try:
        return jobs.read(), False
    except MissingTableError as exc:
        if not optional:
            raise
        log.warning("job table %s does not exist; loading with unknown companies", exc)
        return create_empty_df(jobs.spark, TABLE_SCHEMAS["jobs"]), True


def publish_and_load(
    tracking: DataFrame,
    topic: Topic,
    facts: FactTable,
    jobs: Table,
    state_folder: str | None = None,
    message_format: MessageFormat = PLAIN_FORMAT,
    jobs_optional: bool = False,
) -> tuple[PublishReport, LoadReport]:
    """Publish events, then load the topic's messages; if publishing fails, nothing is loaded.

    With a ``state_folder``, the publisher resumes from its saved watermark; otherwise it sends
    all events.
    """
    if state_folder:
        publish_report = publish_new(tracking, topic, state_folder, message_format)
    else:
        publish_report = publish(tracking, topic, message_format=message_format)
    return publish_report, load(
        topic.read(), facts, jobs, jobs_optional, message_format.event_keys
    )


def _create_scratch_fact_table(spark: SparkSession) -> FolderFactTable:
    return FolderFactTable(spark, f"{create_scratch_folder(spark)}/facts", by_day=False)


def load_hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic's new events into a copy of the fact table, and return the appended rows."""
    facts = _create_scratch_fact_table(spark)
    facts.link(table_path(data_dir, "hourly_facts"))
    messages = read_table(spark, data_dir, "topic_messages")
    report = load(messages, facts, open_dataset_table(spark, data_dir, "jobs"))
    return (
        facts.read()
        .filter(col("updated_at") > lit(report.mark))
        .select(FACT_SCHEMA.names)
    )


def load_without_job_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load without the job table, computing all measures with unknown companies."""
    facts = _create_scratch_fact_table(spark)
    missing_job_table = ParquetTable(
        spark, table_path(create_scratch_folder(spark), "jobs"), TABLE_SCHEMAS["jobs"]
    )
    load(
        read_table(spark, data_dir, "topic_messages"),
        facts,
        missing_job_table,
        jobs_optional=True,
    )
    return facts.read().select(FACT_SCHEMA.names)


def tracking_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from raw events through an empty topic into an empty fact table."""
    facts = _create_scratch_fact_table(spark)
    publish_and_load(
        read_table(spark, data_dir, "tracking"),
        FolderTopic(spark, f"{create_scratch_folder(spark)}/topic", partitions=None),
        facts,
        open_dataset_table(spark, data_dir, "jobs"),
    )
    return facts.read().select(FACT_SCHEMA.names)
