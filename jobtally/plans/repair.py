"""Fact table repairs. Each atomically rewrites only the affected date partitions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from jobtally.errors import UsageError
from jobtally.functions.numbers import or_zero
from jobtally.operators.events import valid_events
from jobtally.operators.facts import compact_facts, control_totals, undated_facts
from jobtally.operators.rollup import as_facts, hourly_rollup, job_companies
from jobtally.operators.skew import join_dimension
from jobtally.sources.datasets import read_table, read_tables
from jobtally.sources.fact_tables import STORED_FACT_SCHEMA, FolderFactTable
from jobtally.sources.scratch import create_scratch_folder
from jobtally.sources.tables import cast_to_schema


def copy_facts(source_df: DataFrame, path: str) -> FolderFactTable:
    """Copy ``source_df`` into a new fact table partitioned by day."""
    facts = FolderFactTable(source_df.sparkSession, path)
    if not facts.is_empty():
        raise UsageError(f"{path} already holds facts")
    facts.replace(cast_to_schema(source_df, STORED_FACT_SCHEMA))
    return facts


def _date_range(first_day: date, last_day: date) -> list[str]:
    if first_day > last_day:
        raise UsageError(f"the first day {first_day} is after the last day {last_day}")
    return [
        str(first_day + timedelta(days=n))
        for n in range((last_day - first_day).days + 1)
    ]


def backfill(
    tracking: DataFrame,
    facts: FolderFactTable,
    jobs: DataFrame,
    first_day: date,
    last_day: date,
) -> None:
    """Rebuild the partitions for ``first_day`` through ``last_day`` from raw events.

    This recovers late events that incremental loads skipped. The loader's watermark is unchanged,
    so only backfill days before it: events after the watermark would be loaded a second time.
    """
    days = _date_range(first_day, last_day)
    end_exclusive = last_day + timedelta(days=1)
    # Timestamps start with the date, so string comparison is exact and allows predicate pushdown.
    in_range = tracking.filter(
        (col("ts") >= str(first_day)) & (col("ts") < str(end_exclusive))
    )
    watermark = facts.mark()
    facts.replace(
        as_facts(hourly_rollup(valid_events(in_range)), jobs, watermark),
        days,
        mark=watermark,
    )


def fold_days(facts: FolderFactTable, first_day: date, last_day: date) -> None:
    """Compact the given date partitions in place, merging partial aggregates and small files.

    Totals, the watermark and rows without a valid hour are preserved.
    """
    days = _date_range(first_day, last_day)
    existing_df = facts.read(days)
    compacted = (
        compact_facts(existing_df)
        .drop("merged_rows")
        .unionByName(undated_facts(existing_df))
    )
    facts.replace(compacted, days, mark=facts.mark())


def restate_companies(facts: FolderFactTable, jobs: DataFrame) -> DataFrame:
    """Update each fact to its job's current company ID, and return the changed rows.

    Facts for unknown jobs, or for jobs with an unparseable company ID, are left unchanged.
    """
    companies = job_companies(jobs).withColumnRenamed(
        "company_id", "current_company_id"
    )
    existing_df = facts.read()
    stale_df = join_dimension(
        existing_df, companies, ["job_id"], like=existing_df
    ).filter(_has_stale_company())
    stale_df, days = facts.stage(stale_df)
    if days:
        company_id = when(_has_stale_company(), col("current_company_id")).otherwise(
            col("company_id")
        )
        affected_df = facts.read(days)
        joined = join_dimension(
            affected_df, companies, ["job_id"], "left", like=affected_df
        )
        facts.replace(
            joined.withColumn("company_id", company_id).drop("current_company_id"), days
        )
    return stale_df.select(
        "id",
        "job_id",
        "dates",
        "spend_hour",
        or_zero(col("company_id")).alias("old_company_id"),
        col("current_company_id").alias("company_id"),
    )


def _has_stale_company() -> Column:
    return col("current_company_id") != or_zero(col("company_id"))


def _copy_facts_to_scratch(spark: SparkSession, data_dir: str) -> FolderFactTable:
    return copy_facts(
        read_table(spark, data_dir, "hourly_facts"),
        f"{create_scratch_folder(spark)}/facts",
    )


def backfill_fact_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 26),
    last_day: date = date(2024, 3, 3),
) -> DataFrame:
    """Backfill a date range in a copy of the fact table, and return totals per day and job."""
    tracking, jobs = read_tables(spark, data_dir, "tracking", "jobs")
    facts = _copy_facts_to_scratch(spark, data_dir)
    backfill(tracking, facts, jobs, first_day, last_day)
    totals = control_totals(facts.read(), ["dates", "job_id", "company_id"]).drop(
        "updated_at"
    )
    return totals.withColumn(
        "rebuilt", col("dates").between(str(first_day), str(last_day))
    )


def restate_fact_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair unknown and stale company IDs in a copy of the fact table, and return the changes."""
    return restate_companies(
        _copy_facts_to_scratch(spark, data_dir), read_table(spark, data_dir, "jobs")
    )
