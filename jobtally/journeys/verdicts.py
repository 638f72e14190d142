"""Turnaround time from an application to the advertiser's verdict."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, unix_millis, when

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.functions.times import to_millis
from jobtally.journeys.funnel import JOURNEY, JOURNEY_ORDER, materialize_journey_events
from jobtally.operators.events import (
    CONVERSION,
    QUALIFIED,
    UNQUALIFIED,
    has_visitor,
    is_event_type,
)
from jobtally.operators.median import median_of_counts
from jobtally.operators.timeline import Timeline, along_timelines
from jobtally.sources.datasets import read_table
from jobtally.sources.scratch import materialize


def compute_turnaround(tracking: DataFrame) -> DataFrame:
    """Compute application counts, answered counts and turnaround hours per campaign.

    Each application is matched to the first verdict at or after it for the same visitor and job.
    The median covers answered applications only, so interpret it alongside the ``waiting`` count.
    Anonymous applications cannot be matched and are counted separately as ``without_visitor``.
    """
    events_df = materialize_journey_events(
        tracking, (CONVERSION, QUALIFIED, UNQUALIFIED), "campaign_id"
    )
    anonymous_df = events_df.filter(is_event_type(CONVERSION) & ~has_visitor()).select(
        or_zero("campaign_id"), lit(True).alias("anonymous")
    )
    wait_counts_df = materialize(
        along_timelines(
            events_df.filter(has_visitor()),
            JOURNEY,
            JOURNEY_ORDER,
            _compute_wait_times,
            stored=True,
        )
        .unionByName(anonymous_df, allowMissingColumns=True)
        .groupBy("campaign_id", "wait_ms")
        .agg(
            count_if(isnull("anonymous")).alias("applications"),
            count("wait_ms").alias("answered"),
            count("anonymous").alias("without_visitor"),
        )
    )
    answered_df = wait_counts_df.filter(col("wait_ms").isNotNull())
    medians_df = median_of_counts(answered_df, ["campaign_id"], "wait_ms", "answered")
    ms_per_hour = to_millis(timedelta(hours=1))
    return (
        wait_counts_df.groupBy("campaign_id")
        .agg(
            *sum_columns("applications", "answered", "without_visitor"),
            F.max("wait_ms").alias("most"),
        )
        .join(medians_df, "campaign_id", "left")
        .select(
            "campaign_id",
            "applications",
            "answered",
            (col("applications") - col("answered")).alias("waiting"),
            (col("median") / ms_per_hour).alias("median_hours"),
            (col("most") / ms_per_hour).alias("longest_hours"),
            "without_visitor",
        )
    )


def _compute_wait_times(line: Timeline) -> DataFrame:
    event_ms = unix_millis("event_time")
    line = line.following("answered_at", when(~is_event_type(CONVERSION), event_ms))
    wait_ms = (col("answered_at") - event_ms).alias("wait_ms")
    return line.rows.filter(is_event_type(CONVERSION)).select(
        or_zero("campaign_id"), wait_ms
    )


def verdict_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pending applications and verdict turnaround time per campaign."""
    return compute_turnaround(read_table(spark, data_dir, "tracking"))
