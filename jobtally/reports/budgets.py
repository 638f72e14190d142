"""Spend versus budget reports for campaigns and job groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, to_date, try_divide, when

from jobtally.functions.numbers import clamp, or_zero, sum_columns
from jobtally.functions.text import read_amount, parse_flag
from jobtally.functions.times import loose_time
from jobtally.operators.facts import dated_facts
from jobtally.sources.datasets import read_tables


def parse_campaign_budgets(campaigns: DataFrame) -> DataFrame:
    """Parse each campaign's active flag, ``budget`` and date range (``first_day``, ``last_day``)."""
    return campaigns.select(
        col("id").alias("campaign_id"),
        parse_flag("is_active").alias("active"),
        read_amount("budget_total").alias("budget"),
        to_date(loose_time("start_date")).alias("first_day"),
        to_date(loose_time("end_date")).alias("last_day"),
    )


def budget_pacing(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare each campaign's spend to date with an evenly paced budget; ``pace`` 1 is on plan."""
    total_days = datediff("last_day", "first_day") + 1
    elapsed_days = clamp(datediff("event_day", "first_day") + 1, 0, total_days)
    planned_spend = when(
        (col("budget") > 0) & (total_days > 0),
        col("budget") * elapsed_days / total_days,
    )
    spend_to_date = F.sum("spend").over(
        Window.partitionBy("campaign_id").orderBy("event_day")
    )
    return (
        dated_facts(facts)
        .groupBy("campaign_id", "event_day")
        .agg(*sum_columns("spend"))
        .join(parse_campaign_budgets(campaigns), "campaign_id")
        .select(
            "campaign_id",
            "event_day",
            "spend",
            spend_to_date.alias("spend_to_date"),
            "budget",
            planned_spend.alias("planned_to_date"),
        )
        .withColumn("pace", try_divide("spend_to_date", "planned_to_date"))
    )


def budget_exhaustion(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the first hour each budgeted group reached its budget, and its spend after that hour."""
    budgets = groups.select(
        col("id").alias("group_id"), read_amount("budget_group").alias("budget")
    ).filter(col("budget") > 0)
    hourly_spend = (
        dated_facts(facts).groupBy("group_id", "hour_start").agg(*sum_columns("spend"))
    )
    cumulative_window = Window.partitionBy("group_id").orderBy("hour_start")
    exhausted_hour = when(col("total") >= col("budget"), col("hour_start"))
    spend_after_exhaustion = when(
        col("hour_start") > col("exhausted_hour"), col("spend")
    )
    return (
        budgets.join(hourly_spend, "group_id", "left")
        .withColumn("total", F.sum("spend").over(cumulative_window))
        .withColumn("exhausted_hour", F.min(exhausted_hour).over(cumulative_window))
        .groupBy("group_id", "budget")
        .agg(
            or_zero(F.sum("spend")).alias("spend"),
            F.min("exhausted_hour").alias("exhausted_hour"),
            or_zero(F.sum(spend_after_exhaustion)).alias("spend_after"),
        )
    )


def campaign_budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each campaign's cumulative spend against an evenly paced budget."""
    return budget_pacing(*read_tables(spark, data_dir, "hourly_facts", "campaigns"))


def group_budget_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour in which each job group exhausted its budget, and its subsequent spend."""
    return budget_exhaustion(
        *read_tables(spark, data_dir, "hourly_facts", "job_groups")
    )
