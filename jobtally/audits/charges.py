"""Billing audits for clicks that were charged in error or at the wrong price."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.functions.text import read_amount
from jobtally.functions.times import loose_time
from jobtally.operators.events import (
    EVENT_ORDER,
    content_hash,
    event_day,
    has_visitor,
    price,
    spend_where,
    valid_clicks,
)
from jobtally.operators.skew import join_dimension
from jobtally.operators.spacing import filter_by_min_gap
from jobtally.sources.datasets import read_table, read_tables
from jobtally.sources.scratch import materialize


def find_out_of_range_bids(tracking: DataFrame, publishers: DataFrame) -> DataFrame:
    """Count clicks outside the bid limits and sum the overpayment, per publisher and day."""
    bid_limits = publishers.select(
        col("id").alias("publisher_id"),
        read_amount("min_bid").alias("min_bid"),
        read_amount("max_bid").alias("max_bid"),
    )
    bid, clicks = col("bid"), col("clicks")
    below_min = bid < col("min_bid")
    above_max = bid > col("max_bid")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        valid_clicks(tracking)
        .filter(bid.isNotNull())
        .groupBy("publisher_id", event_day(), "bid")
        .agg(count("*").alias("clicks"))
        .join(bid_limits, "publisher_id")
        .groupBy("publisher_id", "event_day")
        .agg(
            *sum_columns("clicks"),
            sum_if(clicks, below_min).alias("below_min"),
            sum_if(clicks, above_max).alias("above_max"),
            sum_if(clicks * (bid - col("max_bid")), above_max).alias("overpaid"),
        )
        .filter(col("below_min") + col("above_max") > 0)
    )


def compute_off_schedule_spend(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate clicks charged before a job started or after it ended, per job and publisher."""
    schedule = jobs.select(
        col("id").alias("job_id"),
        loose_time("start_date").alias("starts_at"),
        loose_time("end_date").alias("ends_at"),
    )
    clicks = valid_clicks(tracking).select(
        "job_id", or_zero("publisher_id"), "event_time", "bid"
    )
    event_time = col("event_time")
    timing = when(event_time < col("starts_at"), "before_start").when(
        event_time > col("ends_at"), "after_end"
    )
    return (
        join_dimension(clicks, schedule, ["job_id"], like=tracking)
        .withColumn("timing", timing)
        .filter(col("timing").isNotNull())
        .groupBy("job_id", "publisher_id", "timing")
        .agg(
            count("*").alias("clicks"),
            F.sum(price()).alias("spend"),
            F.min(event_time).alias("first_ts"),
            F.max(event_time).alias("last_ts"),
        )
    )


def repeat_charges(
    tracking: DataFrame, free_for: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute billable clicks and refunds per campaign and day.

    After a billable click, the same visitor's clicks on that job are free for ``free_for``; free
    clicks do not extend that window. Clicks without a visitor are always billable.
    """
    clicks = valid_clicks(tracking).select(
        "uid", "job_id", *EVENT_ORDER, "campaign_id", "bid"
    )
    clicks = materialize(clicks)
    billable = filter_by_min_gap(
        clicks.filter(has_visitor()), ["uid", "job_id"], EVENT_ORDER, free_for
    )
    # Every click appears once as "seen"; a visitor's billable click appears again as "billed".
    flagged = clicks.withColumns(
        {"seen": lit(True), "billed": ~has_visitor()}
    ).unionByName(billable.withColumns({"seen": lit(False), "billed": lit(True)}))
    return flagged.groupBy(or_zero("campaign_id"), event_day()).agg(
        count_if("seen").alias("clicks"),
        count_if("billed").alias("billable_clicks"),
        spend_where(col("billed")).alias("billable_spend"),
        (spend_where(col("seen")) - spend_where(col("billed"))).alias("refund"),
    )


def compute_retry_charges(tracking: DataFrame) -> DataFrame:
    """Count clicks duplicated under a new key and sum their spend, per campaign and day."""
    retries = col("count") - 1
    return (
        valid_clicks(tracking)
        .groupBy("event_time", "job_id", "campaign_id", "bid", content_hash(tracking))
        .count()
        .groupBy(or_zero("campaign_id"), event_day())
        .agg(
            F.sum("count").alias("clicks"),
            F.sum(retries).alias("retried_clicks"),
            F.sum(retries * price()).alias("retried_spend"),
        )
        .filter(col("retried_clicks") > 0)
    )


def bids_outside_publisher_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks priced outside their publisher's bid range."""
    return find_out_of_range_bids(
        *read_tables(spark, data_dir, "tracking", "publishers")
    )


def spend_outside_job_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks charged outside a job's scheduled dates, grouped by publisher."""
    return compute_off_schedule_spend(*read_tables(spark, data_dir, "tracking", "jobs"))


def retried_click_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the duplicate charges caused by retries storing the same click again."""
    return compute_retry_charges(read_table(spark, data_dir, "tracking"))


def repeat_click_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill at most one click per visitor and job every 30 minutes, and sum the refunds."""
    return repeat_charges(read_table(spark, data_dir, "tracking"))
