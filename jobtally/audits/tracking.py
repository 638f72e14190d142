"""Tracking audits: missing fields, mismatched ids, idle jobs and untracked applications."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    to_date,
    try_divide,
    unix_micros,
    when,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.functions.text import parse_flag, read_id
from jobtally.functions.times import (
    INITIAL_WATERMARK,
    from_micros,
    loose_time,
    strict_time,
)
from jobtally.operators.events import (
    CONVERSION,
    KNOWN_EVENT_TYPES,
    click_spend,
    is_event_type,
    valid_clicks,
    valid_events,
)
from jobtally.operators.once import with_computed_once
from jobtally.operators.profile import unpivot_to_cells, profile_cells
from jobtally.sources.datasets import read_table, read_tables
from jobtally.sources.scratch import materialize_with_metrics
from jobtally.sources.sizes import repartition_small_input


def profile_columns_by_day(tracking: DataFrame) -> DataFrame:
    """Compute null, empty-string and distinct counts and max length per column and event day."""
    day = coalesce(to_date(loose_time("ts")).cast("string"), lit("unreadable"))
    dated = repartition_small_input(tracking).withColumn("event_day", day)
    cells = unpivot_to_cells(dated, "event_day", tracking.columns)
    return profile_cells(cells, "event_day").drop("total_chars")


def audit_time_formats(tracking: DataFrame) -> DataFrame:
    """Count timestamps per publisher that load as is, need normalizing or cannot be loaded.

    The plain publish job forwards ISO variants unchanged, and the loader then silently drops them.
    """
    strict_ts = strict_time("ts")
    parsed = with_computed_once(
        tracking, strict=strict_ts, time=coalesce(strict_ts, loose_time("ts"))
    )
    is_recent = col("time") > lit(INITIAL_WATERMARK)
    return parsed.groupBy(or_zero("publisher_id")).agg(
        count("*").alias("row_count"),
        count_if(is_recent & col("strict").isNotNull()).alias("loadable"),
        count_if(is_recent & col("strict").isNull()).alias("needs_normalizing"),
        count_if(~is_recent).alias("too_old"),
        count_if(col("time").isNull()).alias("unreadable"),
    )


def find_hierarchy_mismatches(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Find jobs whose events have a different campaign or group, and sum misattributed spend."""
    event_totals = (
        valid_events(tracking)
        .filter(is_event_type(*KNOWN_EVENT_TYPES))
        .groupBy("job_id", "campaign_id", "group_id")
        .agg(count("*").alias("events"), click_spend().alias("spend"))
    )
    job_hierarchy = jobs.select(
        col("id").alias("job_id"),
        read_id("campaign_id").alias("job_campaign_id"),
        read_id("group_id").alias("job_group_id"),
    )

    def is_mismatch(column: str) -> Column:
        event_value = col(column)
        job_value = col(f"job_{column}")
        return (event_value != 0) & (job_value != 0) & (event_value != job_value)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        event_totals.join(job_hierarchy, "job_id")
        .groupBy("job_id")
        .agg(
            *sum_columns("events"),
            sum_if("events", is_mismatch("campaign_id")).alias("wrong_campaign"),
            sum_if("events", is_mismatch("group_id")).alias("wrong_group"),
            sum_if("spend", is_mismatch("campaign_id") | is_mismatch("group_id")).alias(
                "misbooked_spend"
            ),
        )
        .filter(col("wrong_campaign") + col("wrong_group") > 0)
    )


def find_idle_jobs(
    jobs: DataFrame, tracking: DataFrame, idle_period: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find active jobs with no clicks for ``idle_period``, as of the dataset's latest click."""
    clicks_by_job = valid_clicks(tracking).groupBy("job_id")
    click_stats, metrics = materialize_with_metrics(
        clicks_by_job.agg(
            count("*").alias("clicks"), F.max("event_time").alias("last_click")
        ),
        now=F.max(unix_micros("last_click")),
    )
    as_of = lit(from_micros(metrics["now"])).cast("timestamp")
    active_jobs = jobs.filter(
        parse_flag("is_active")
        & (coalesce(loose_time("start_date"), as_of) <= as_of)
        & (coalesce(loose_time("end_date"), as_of) >= as_of)
    )
    return (
        active_jobs.select(col("id").alias("job_id"), "title")
        .join(click_stats, "job_id", "left")
        .filter(
            col("last_click").isNull() | (col("last_click") <= as_of - lit(idle_period))
        )
        .withColumn("clicks", or_zero("clicks"))
    )


def compute_conversion_coverage(
    applications: DataFrame, tracking: DataFrame
) -> DataFrame:
    """Compare recorded application and tracked conversion counts per job and publisher."""
    recorded = applications.select(
        read_id("job_id").alias("job_id"),
        read_id("publisher_id").alias("publisher_id"),
        lit(False).alias("tracked"),
    ).filter(col("job_id").isNotNull())
    tracked = (
        valid_events(tracking)
        .filter(is_event_type(CONVERSION))
        .select("job_id", "publisher_id", lit(True).alias("tracked"))
    )
    return (
        recorded.unionByName(tracked)
        .groupBy("job_id", or_zero("publisher_id"))
        .agg(
            count_if(~col("tracked")).alias("applications"),
            count_if("tracked").alias("conversions"),
        )
        .withColumns(
            {
                "untracked": col("applications") - col("conversions"),
                "tracked_share": try_divide("conversions", "applications"),
            }
        )
    )


def tracking_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column by day to detect a producer dropping or changing a field."""
    return profile_columns_by_day(read_table(spark, data_dir, "tracking"))


def time_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which publishers send event timestamps that the loader cannot parse."""
    return audit_time_formats(read_table(spark, data_dir, "tracking"))


def event_hierarchy_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend that events attribute to a campaign or group other than their job's."""
    return find_hierarchy_mismatches(*read_tables(spark, data_dir, "tracking", "jobs"))


def idle_active_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active jobs with no clicks in the last seven days, including those never clicked."""
    return find_idle_jobs(*read_tables(spark, data_dir, "jobs", "tracking"))


def applications_vs_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded applications with tracked conversions to detect broken tracking."""
    return compute_conversion_coverage(
        *read_tables(spark, data_dir, "applications", "tracking")
    )
