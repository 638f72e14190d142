"""Daily campaign trends: rolling seven-day metrics and click anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.operators.facts import dated_facts
from jobtally.operators.once import with_computed_once
from jobtally.sources.datasets import read_table

BASELINE_DAYS = 14

# A day is an anomaly if it deviates from its baseline by both this factor and this many clicks.
ANOMALY_FACTOR = 3
ANOMALY_MARGIN = 10


def _aggregate_daily(facts: DataFrame, *measures: str) -> DataFrame:
    day = unix_date("event_day").alias("day")
    return dated_facts(facts).groupBy("campaign_id", day).agg(*sum_columns(*measures))


def _campaign_day_window() -> WindowSpec:
    return Window.partitionBy("campaign_id").orderBy("day")


def rolling_week(facts: DataFrame) -> DataFrame:
    """Compute rolling 7-calendar-day totals and prior-week spend per campaign and day with facts."""
    current_week = _campaign_day_window().rangeBetween(-6, 0)
    previous_week = _campaign_day_window().rangeBetween(-13, -7)
    measures = ("clicks", "conversions", "spend")
    return (
        _aggregate_daily(facts, *measures)
        .select(
            "campaign_id",
            date_from_unix_date("day").alias("event_day"),
            *[F.sum(name).over(current_week).alias(f"{name}_7d") for name in measures],
            or_zero(F.sum("spend").over(previous_week)).alias("previous_spend_7d"),
        )
        .withColumns(
            {
                "cost_per_conversion_7d": try_divide("spend_7d", "conversions_7d"),
                "spend_ratio": try_divide("spend_7d", "previous_spend_7d"),
            }
        )
    )


def click_anomalies(facts: DataFrame) -> DataFrame:
    """Return the days when a campaign's clicks deviate sharply from its prior two-week median.

    Days without facts count as 0 clicks. Gaps are filled for at most two weeks after a fact:
    any later missing day has a baseline of 0 and cannot be an anomaly.
    """
    day = col("day")
    clicks = col("clicks")
    baseline = col("baseline")
    gap_end = coalesce(lead(day).over(_campaign_day_window()) - 1, day)
    daily_clicks = (
        _aggregate_daily(facts, "clicks")
        .select(
            "campaign_id",
            "clicks",
            F.min(day).over(_campaign_day_window()).alias("first_day"),
            sequence(day, least(gap_end, day + BASELINE_DAYS)).alias("days"),
        )
        .select(
            "campaign_id",
            "clicks",
            "first_day",
            posexplode("days").alias("later", "day"),
        )
        .withColumn("clicks", when(col("later") == 0, clicks).otherwise(0))
        .withColumn(
            "seen",
            collect_list(clicks).over(
                _campaign_day_window().rangeBetween(-BASELINE_DAYS, -1)
            ),
        )
    )
    zero_padding = array_repeat(lit(0).cast("bigint"), BASELINE_DAYS - size("seen"))
    history = sort_array(concat("seen", zero_padding))
    median = (history[(BASELINE_DAYS - 1) // 2] + history[BASELINE_DAYS // 2]) / 2
    is_spike = clicks > greatest(baseline * ANOMALY_FACTOR, baseline + ANOMALY_MARGIN)
    is_drop = clicks < least(baseline / ANOMALY_FACTOR, baseline - ANOMALY_MARGIN)
    eligible_days = daily_clicks.filter(day - col("first_day") >= BASELINE_DAYS)
    return (
        with_computed_once(eligible_days, baseline=median)
        .filter(is_spike | is_drop)
        .select(
            "campaign_id",
            date_from_unix_date(day).alias("event_day"),
            "clicks",
            "baseline",
            when(is_spike, "up").otherwise("down").alias("direction"),
        )
    )


def campaign_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's rolling seven-day totals and week-over-week spend ratio."""
    return rolling_week(read_table(spark, data_dir, "hourly_facts"))


def campaign_click_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a campaign's clicks spike or drop relative to the previous two weeks."""
    return click_anomalies(read_table(spark, data_dir, "hourly_facts"))
