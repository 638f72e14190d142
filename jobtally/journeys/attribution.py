"""Rule-based attribution of conversions to a visitor's clicks on the same job.

Neither model joins clicks to conversions, which would cause a many-to-many row explosion for
high-volume visitors. Both scan a single ordered timeline containing the two event types.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    struct,
    try_divide,
    unix_millis,
    when,
)

from jobtally.functions.numbers import or_zero
from jobtally.functions.times import to_millis
from jobtally.journeys.funnel import JOURNEY, JOURNEY_ORDER, materialize_journey_events
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    has_visitor,
    is_event_type,
    price,
)
from jobtally.operators.timeline import Timeline, along_timelines
from jobtally.sources.datasets import read_table

LOOKBACK = timedelta(days=7)

# Sort order for equal timestamps: lookback window start, then clicks, then window end.
_OPENS, _CLICK, _CLOSES = -1, 0, 1


def last_clicks(tracking: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Return each conversion with the visitor's last click on that job in ``lookback``, if any."""
    events_df = materialize_journey_events(
        tracking, (CLICK, CONVERSION), "publisher_id"
    )

    def with_last_click(line: Timeline) -> DataFrame:
        click = struct("create_time", "event_time", or_zero("publisher_id"))
        return line.previous("click", when(is_event_type(CLICK), click)).rows.filter(
            is_event_type(CONVERSION)
        )

    identified_df = events_df.filter(has_visitor())
    anonymous_df = events_df.filter(is_event_type(CONVERSION) & ~has_visitor())
    attributed_df = along_timelines(
        identified_df, JOURNEY, JOURNEY_ORDER, with_last_click, stored=True
    )
    conversions_df = attributed_df.unionByName(anonymous_df, allowMissingColumns=True)
    lag_ms = unix_millis("event_time") - unix_millis("click.event_time")
    within_lookback = lag_ms <= to_millis(lookback)
    return conversions_df.select(
        col("create_time").alias("conversion_key"),
        "job_id",
        col("event_time").alias("converted_at"),
        when(within_lookback, col("click.create_time")).alias("click_key"),
        when(within_lookback, col("click.publisher_id")).alias("publisher_id"),
        when(within_lookback, lag_ms).alias("lag_ms"),
    )


def linear_credit(tracking: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Aggregate clicks, spend and linear attribution credit by campaign and publisher.

    Each conversion is exploded into two marker rows: the start and end of its lookback window.
    """
    roles = when(is_event_type(CLICK), lit([_CLICK])).otherwise(lit([_OPENS, _CLOSES]))
    offset_ms = when(col("role") == _OPENS, to_millis(lookback)).otherwise(0)
    click_columns = ("campaign_id", "publisher_id", "bid")
    events_df = materialize_journey_events(
        tracking, (CLICK, CONVERSION), *click_columns
    )
    markers_df = (
        events_df.filter(has_visitor())
        .withColumn("role", explode(roles))
        .withColumn("at", unix_millis("event_time") - offset_ms)
        .drop("event_time", "custom_track")
    )
    sort_columns = ["at", "role", "create_time"]
    attributed_df = along_timelines(
        markers_df, JOURNEY, sort_columns, _credit_clicks, stored=True
    )
    anonymous_df = events_df.filter(is_event_type(CLICK) & ~has_visitor()).select(
        *click_columns
    )
    return (
        attributed_df.unionByName(anonymous_df, allowMissingColumns=True)
        .groupBy(or_zero("campaign_id"), or_zero("publisher_id"))
        .agg(
            count("*").alias("clicks"),
            F.sum(price()).alias("spend"),
            or_zero(F.sum(col("credit").cast("double"))).alias("credit"),
        )
        .withColumn("cost_per_credit", try_divide("spend", "credit"))
    )


def _credit_clicks(line: Timeline) -> DataFrame:
    """Credit each click with an equal share of every conversion whose lookback window contains it.

    A running total adds each share at its window start and subtracts it at the window end. Decimals
    make the two cancel exactly, so a click outside all windows gets 0 with no floating-point error.
    """
    is_click = col("role") == _CLICK
    line = line.running_total("clicks_so_far", is_click.cast("int"))
    event_window = Window.partitionBy(*JOURNEY, "create_time")
    click_count = F.sum(col("role") * col("clicks_so_far")).over(event_window)
    share = try_divide(-col("role"), click_count).cast("decimal(28, 24)")
    line = line.with_column("share", share).running_total("credit", col("share"))
    return line.rows.filter(is_click)


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each application to the visitor's last click on that job in the prior 7 days."""
    return last_clicks(read_table(spark, data_dir, "tracking"))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each application equally to its preceding clicks and compute cost per credit."""
    return linear_credit(read_table(spark, data_dir, "tracking"))
