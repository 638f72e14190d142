"""Maintain fact tables with one row per grain, by compaction or by incremental upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from jobtally.functions.numbers import or_zero
from jobtally.functions.times import INITIAL_WATERMARK
from jobtally.operators.facts import compact_facts, undated_facts
from jobtally.operators.messages import message_events
from jobtally.operators.rollup import ADDITIVE_MEASURES, GRAIN, mean_bid, stage_facts
from jobtally.sources.datasets import read_table, read_tables
from jobtally.sources.fact_tables import STORED_FACT_SCHEMA, get_watermark
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import FACT_SCHEMA, build_schema
from jobtally.sources.scratch import staging_folder, create_scratch_folder
from jobtally.sources.tables import cast_to_schema

COMPACTED_FACT_SCHEMA = build_schema(STORED_FACT_SCHEMA, "merged_rows bigint")
MERGED_FACT_SCHEMA = build_schema(FACT_SCHEMA, "merge_action")


def compact(facts: DataFrame, target_path: str, quarantine_path: str) -> FolderTable:
    """Overwrite the table at ``target_path`` with ``facts`` aggregated to one row per grain.

    Rows without a valid date or hour go to the table at ``quarantine_path``. Readers see the
    previous compacted table until the new one is complete.
    """
    spark = facts.sparkSession
    quarantine = FolderTable(spark, quarantine_path, STORED_FACT_SCHEMA)
    quarantine.replace(cast_to_schema(undated_facts(facts), STORED_FACT_SCHEMA))
    target = FolderTable(
        spark, target_path, COMPACTED_FACT_SCHEMA, partition_by="dates"
    )
    target.replace(compact_facts(facts))
    return target


def open_merged_table(spark: SparkSession, path: str) -> FolderTable:
    """Open the target of :func:`merge_new_events`; ``merge_action`` records a row's last change."""
    return FolderTable(spark, path, MERGED_FACT_SCHEMA, partition_by="dates").create()


def seed_merged_table(target: FolderTable, facts: DataFrame) -> None:
    """Initialize ``target`` from an append-only fact table and copy that table's watermark."""
    compacted = (
        compact_facts(facts)
        .drop("id", "merged_rows")
        .withColumn("merge_action", lit("kept"))
    )
    target.replace(compacted, mark=max(get_watermark(facts), INITIAL_WATERMARK))


def merge_new_events(
    messages: DataFrame, target: FolderTable, jobs: DataFrame
) -> datetime:
    """Upsert facts for the events after the watermark of ``target`` and return the new watermark.

    Only date partitions with new events are rewritten. The watermark is committed atomically with
    the rows, so the merge is idempotent.
    """
    watermark = target.saved_mark() or INITIAL_WATERMARK
    with staging_folder(target.spark) as staging:
        batch = stage_facts(message_events(messages, watermark), jobs, staging)
        if not batch.size:
            return watermark
        updates = batch.rows.withColumn("merge_action", lit("inserted"))
        target.merge(updates, _merge_by_grain, mark=batch.updated_at)
    return batch.updated_at


def _merge_by_grain(stored: DataFrame, new: DataFrame) -> DataFrame:
    is_matched = (
        col("stored.merge_action").isNotNull() & col("new.merge_action").isNotNull()
    )
    unmatched_action = coalesce("new.merge_action", "stored.merge_action")
    merged = stored.alias("stored").join(new.alias("new"), list(GRAIN), "full")
    return merged.select(
        *GRAIN,
        *[
            (or_zero(col(f"stored.{name}")) + or_zero(col(f"new.{name}"))).alias(name)
            for name in ADDITIVE_MEASURES
        ],
        *[
            coalesce(f"new.{name}", f"stored.{name}").alias(name)
            for name in ("company_id", "sources", "updated_at")
        ],
        when(is_matched, "updated").otherwise(unmatched_action).alias("merge_action"),
    ).select("*", mean_bid())


def compact_hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the partial aggregates from frequent loads into one row per grain."""
    folder = create_scratch_folder(spark)
    facts = read_table(spark, data_dir, "hourly_facts")
    return compact(facts, f"{folder}/compacted", f"{folder}/undated").read().drop("id")


def upsert_hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's new events into a fact table that keeps one row per grain."""
    facts, messages, jobs = read_tables(
        spark, data_dir, "hourly_facts", "topic_messages", "jobs"
    )
    target = open_merged_table(spark, f"{create_scratch_folder(spark)}/merged")
    seed_merged_table(target, facts)
    merge_new_events(messages, target, jobs)
    return target.read().drop("sources")
