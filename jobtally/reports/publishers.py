"""Publisher performance reports: a ranking and a gap-filled hourly series for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    last,
    lead,
    least,
    lit,
    rank,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.operators.facts import dated_facts
from jobtally.sources.datasets import read_table, read_tables

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_WEEK = 7 * 24 * _SECONDS_PER_HOUR


def scorecard(facts: DataFrame, publishers: DataFrame) -> DataFrame:
    """Rank all publishers by qualified applications, including those with no activity."""
    measures = ("clicks", "conversions", "qualified", "spend")
    publisher_names = publishers.select(
        col("id").alias("publisher_id"), "publisher_name"
    )
    global_window = Window.partitionBy()
    return (
        dated_facts(facts)
        .groupBy("publisher_id")
        .agg(count_distinct("job_id").alias("jobs"), *sum_columns(*measures))
        .join(publisher_names, "publisher_id", "full")
        .select("publisher_id", "publisher_name", *map(or_zero, ("jobs", *measures)))
        .withColumns(
            {
                "cost_per_qualified": try_divide("spend", "qualified"),
                "spend_share": try_divide("spend", F.sum("spend").over(global_window)),
                "qualified_rank": rank().over(global_window.orderBy(desc("qualified"))),
            }
        )
    )


def hourly_series(facts: DataFrame) -> DataFrame:
    """Return each publisher's hourly series from first to last fact, forward-filling cost per click.

    Each hour with facts generates the missing hours after it, which avoids a calendar table join.
    Gaps are exploded one week at a time, because an outlier date can create a gap of centuries.
    """
    measures = ("clicks", "conversions", "spend")
    hour_window = Window.partitionBy("publisher_id").orderBy("start")
    start = col("start")
    end = col("until")
    week = col("week")
    cost_per_click = when(col("clicks") > 0, col("spend") / col("clicks"))
    hours_of_week = sequence(
        week,
        least(end, week + _SECONDS_PER_WEEK - _SECONDS_PER_HOUR),
        lit(_SECONDS_PER_HOUR),
    )
    has_facts = col("hour") == start
    return (
        dated_facts(facts)
        .groupBy("publisher_id", unix_seconds("hour_start").alias("start"))
        .agg(*sum_columns(*measures))
        .withColumns(
            {
                "until": coalesce(
                    lead(start).over(hour_window) - _SECONDS_PER_HOUR, start
                ),
                "last_bid": last(cost_per_click, ignorenulls=True).over(hour_window),
            }
        )
        .withColumn("week", explode(sequence(start, end, lit(_SECONDS_PER_WEEK))))
        .withColumn("hour", explode(hours_of_week))
        .select(
            "publisher_id",
            timestamp_seconds("hour").alias("hour_start"),
            has_facts.alias("has_facts"),
            *[when(has_facts, col(name)).otherwise(0).alias(name) for name in measures],
            "last_bid",
        )
    )


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publishers by qualified applications, with their cost and share of spend."""
    return scorecard(*read_tables(spark, data_dir, "hourly_facts", "publishers"))


def publisher_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly time series per publisher, filling missing hours with zeros."""
    return hourly_series(read_table(spark, data_dir, "hourly_facts"))
