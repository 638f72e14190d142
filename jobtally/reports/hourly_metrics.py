"""Hourly metrics computed directly from raw events, exposed as DataFrames and SQL views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, lit, nullif, to_date, when

from jobtally.functions.numbers import or_zero
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    METRIC_NAMES,
    QUALIFIED,
    UNQUALIFIED,
    is_event_type,
    price,
    valid_events,
)
from jobtally.operators.rollup import (
    COUNT_COLUMNS,
    PLACEMENT_COLUMNS,
    hourly_rollup,
    with_company,
)
from jobtally.sources.datasets import read_table

METRIC_KEY = ("job_id", "event_date", "event_hour", *PLACEMENT_COLUMNS)


def combined_metrics(events: DataFrame) -> DataFrame:
    """Compute all four hourly metrics; a metric with no events in an hour is null, not 0.

    Equivalent to a full outer join of the four metrics, but needs only one scan and one shuffle.
    """
    has_clicks = col("clicks") > 0
    count_exprs = {
        event_type: nullif(COUNT_COLUMNS[event_type], lit(0)).alias(name)
        for event_type, name in METRIC_NAMES.items()
    }
    return hourly_rollup(events).select(
        "job_id",
        to_date("dates").alias("event_date"),
        col("hours").alias("event_hour"),
        *PLACEMENT_COLUMNS,
        when(has_clicks, col("bid_set")).alias("bid_set"),
        count_exprs.pop(CLICK),
        when(has_clicks, col("spend_hour")).alias("spend_hour"),
        *count_exprs.values(),
    )


def event_type_metric(events: DataFrame, event_type: str) -> DataFrame:
    """Filter to ``event_type`` and count events per hour, adding mean bid and spend for clicks."""
    measures = [count("*").alias(METRIC_NAMES[event_type])]
    if event_type == CLICK:
        measures = [
            avg(price()).alias("bid_set"),
            *measures,
            F.sum(price()).alias("spend_hour"),
        ]
    hour_keys = [
        to_date("event_time").alias("event_date"),
        hour("event_time").alias("event_hour"),
    ]
    matching_events = events.filter(is_event_type(event_type))
    return matching_events.groupBy(
        "job_id", *hour_keys, *map(or_zero, PLACEMENT_COLUMNS)
    ).agg(*measures)


def join_metrics(*metrics: DataFrame) -> DataFrame:
    """Full outer join separately computed or stored metrics on ``METRIC_KEY``."""
    return reduce(
        lambda left, right: left.join(right, list(METRIC_KEY), "full"), metrics
    )


def create_metric_views(events: DataFrame, prefix: str = "hourly") -> None:
    """Register the metrics as session-scoped temporary views.

    The views are ``PREFIX_clicks``, ``PREFIX_conversions``, ``PREFIX_qualified``,
    ``PREFIX_unqualified``, and ``PREFIX_metrics`` for all four combined.
    """
    for event_type, name in METRIC_NAMES.items():
        event_type_metric(events, event_type).createOrReplaceTempView(
            f"{prefix}_{name}"
        )
    combined_metrics(events).createOrReplaceTempView(f"{prefix}_metrics")


def _read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(read_table(spark, data_dir, "tracking"))


def sql_metric_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create SQL views for the four hourly metrics, and return the combined view."""
    create_metric_views(_read_valid_events(spark, data_dir))
    return spark.sql("SELECT * FROM hourly_metrics")


def metric_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks, mean bid and spend per job, hour and placement."""
    return event_type_metric(_read_valid_events(spark, data_dir), CLICK)


def metric_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per job, hour and placement."""
    return event_type_metric(_read_valid_events(spark, data_dir), CONVERSION)


def metric_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualified applications per job, hour and placement."""
    return event_type_metric(_read_valid_events(spark, data_dir), QUALIFIED)


def metric_unqualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unqualified applications per job, hour and placement."""
    return event_type_metric(_read_valid_events(spark, data_dir), UNQUALIFIED)


def rollup_full_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four metrics separately and join them, filling missing values with 0."""
    events = _read_valid_events(spark, data_dir)
    return join_metrics(
        *[event_type_metric(events, event_type) for event_type in METRIC_NAMES]
    ).fillna(0)


def rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw events by job, hour, publisher, campaign and group in a single pass."""
    return hourly_rollup(_read_valid_events(spark, data_dir))


def enrich_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw events and add each job's company, without using a topic or writing output."""
    return with_company(
        rollup_hourly(spark, data_dir), read_table(spark, data_dir, "jobs")
    )
