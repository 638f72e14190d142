"""Traffic reports that require raw events: channel performance, dayparting and bid history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hour,
    lit,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    weekday,
    when,
)

from jobtally.functions.numbers import or_zero
from jobtally.functions.text import folded, null_if_empty, web_host
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    EVENT_ORDER,
    click_spend,
    count_event_type,
    is_event_type,
    valid_clicks,
    valid_events,
)
from jobtally.operators.timeline import Timeline, along_timelines
from jobtally.sources.datasets import read_table

NO_CHANNEL = "(none)"

# Browsers report the offset as UTC minus local time, in minutes; valid zones span UTC+14 to UTC-12.
VALID_TZ_OFFSET_RANGE = (-840, 720)


def _clicks_and_conversions(tracking: DataFrame) -> DataFrame:
    return valid_events(tracking).filter(is_event_type(CLICK, CONVERSION))


def channel_performance(tracking: DataFrame) -> DataFrame:
    """Aggregate by UTM source, medium and referrer host, ignoring case and surrounding whitespace."""
    channel_keys = {
        "utm_source": null_if_empty(folded("utm_source")),
        "utm_medium": null_if_empty(folded("utm_medium")),
        "referrer_host": web_host("rl"),
    }
    return (
        _clicks_and_conversions(tracking)
        .groupBy(
            [
                coalesce(expr, lit(NO_CHANNEL)).alias(name)
                for name, expr in channel_keys.items()
            ]
        )
        .agg(
            count_event_type(CLICK).alias("clicks"),
            count_event_type(CONVERSION).alias("conversions"),
            count_distinct(null_if_empty("uid")).alias("visitors"),
            click_spend().alias("spend"),
        )
    )


def daypart_profile(tracking: DataFrame) -> DataFrame:
    """Aggregate by device and the visitor's local weekday (Monday is 1) and hour."""
    local_time = timestamp_seconds(unix_seconds("event_time") - col("tz") * 60)
    mobile_flag = col("md")
    device = when(mobile_flag == "true", "mobile").when(
        mobile_flag == "false", "desktop"
    )
    return (
        _clicks_and_conversions(tracking)
        .filter(col("tz").between(*VALID_TZ_OFFSET_RANGE))
        .groupBy(
            device.otherwise("unknown").alias("device"),
            (weekday(local_time) + 1).alias("local_weekday"),
            hour(local_time).alias("local_hour"),
        )
        .agg(
            count_event_type(CLICK).alias("clicks"),
            count_event_type(CONVERSION).alias("conversions"),
            click_spend().alias("spend"),
        )
        .withColumn("conversion_rate", try_divide("conversions", "clicks"))
    )


def bid_periods(tracking: DataFrame) -> DataFrame:
    """Return bid validity periods per job and publisher; ``valid_to`` is null for the current bid."""
    placement_keys = ["job_id", "publisher_id"]
    clicks = (
        valid_clicks(tracking)
        .filter(col("bid").isNotNull())
        .select("job_id", or_zero("publisher_id"), *EVENT_ORDER, "bid")
    )

    def build_periods(timeline: Timeline) -> DataFrame:
        timeline = timeline.previous("bid_before", col("bid")).following(
            "next_time", col("event_time")
        )
        bid_changed = ~col("bid").eqNullSafe(col("bid_before"))
        has_ended = count("next_time") == count("*")
        return (
            timeline.running_total("period_no", bid_changed.cast("int"))
            .rows.groupBy(
                *placement_keys, col("period_no").cast("int").alias("period_no"), "bid"
            )
            .agg(
                count("*").alias("clicks"),
                F.min("event_time").alias("valid_from"),
                when(has_ended, F.max("next_time")).alias("valid_to"),
            )
        )

    return along_timelines(clicks, placement_keys, EVENT_ORDER, build_periods)


def traffic_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic sources by UTM parameters and referrer host."""
    return channel_performance(read_table(spark, data_dir, "tracking"))


def local_daypart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks and applications by local weekday, hour and device, for bid scheduling."""
    return daypart_profile(read_table(spark, data_dir, "tracking"))


def bid_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the bid history per job and publisher from click events."""
    return bid_periods(read_table(spark, data_dir, "tracking"))
