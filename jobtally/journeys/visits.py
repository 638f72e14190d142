"""Sessionization and visitor retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    min_by,
    struct,
    to_date,
    unix_millis,
    when,
)

from jobtally.functions.numbers import or_zero
from jobtally.functions.times import to_millis, week_start
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    EVENT_ORDER,
    click_spend,
    count_event_type,
    has_visitor,
    valid_events,
)
from jobtally.operators.timeline import Timeline, along_timelines
from jobtally.sources.datasets import read_table


def sessionize(
    tracking: DataFrame, timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return one row per session. Inactivity longer than ``timeout`` starts a new session."""
    events = (
        valid_events(tracking)
        .filter(has_visitor())
        .select(
            "uid",
            *EVENT_ORDER,
            "custom_track",
            "job_id",
            "bid",
            or_zero("publisher_id"),
        )
    )

    def aggregate_sessions(timeline: Timeline) -> DataFrame:
        event_ms = unix_millis("event_time")
        is_start = coalesce(event_ms - col("before") > to_millis(timeout), lit(True))
        sessionized = timeline.previous("before", event_ms).running_total(
            "session_no", is_start.cast("int")
        )
        return sessionized.rows.groupBy(
            "uid", col("session_no").cast("int").alias("session_no")
        ).agg(
            F.min("event_time").alias("started"),
            F.max("event_time").alias("ended"),
            count("*").alias("events"),
            count_event_type(CLICK).alias("clicks"),
            count_event_type(CONVERSION).alias("conversions"),
            count_distinct("job_id").alias("jobs"),
            click_spend().alias("spend"),
            F.max(when(is_start, col("publisher_id"))).alias("entry_publisher_id"),
        )

    return along_timelines(events, ["uid"], EVENT_ORDER, aggregate_sessions)


def compute_weekly_retention(tracking: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each visitor's first publisher and week."""
    week = week_start(to_date("event_time"))
    visitors = (
        valid_events(tracking)
        .filter(has_visitor())
        .groupBy("uid")
        .agg(
            min_by(or_zero("publisher_id"), struct(*EVENT_ORDER)).alias("publisher_id"),
            F.min(week).alias("cohort_week"),
            collect_set(week).alias("weeks"),
        )
    )
    cohort_keys = ["publisher_id", "cohort_week"]
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        visitors.select(*cohort_keys, explode("weeks").alias("week"))
        .groupBy(*cohort_keys, weeks_later.alias("weeks_later"))
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's events and summarise activity and spend per session."""
    return sessionize(read_table(spark, data_dir, "tracking"))


def weekly_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly visitor retention by acquiring publisher."""
    return compute_weekly_retention(read_table(spark, data_dir, "tracking"))
