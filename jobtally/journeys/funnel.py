"""Conversion funnel from click to application to verdict, tracked per visitor and job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, unix_millis, when

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    QUALIFIED,
    has_visitor,
    is_event_type,
    valid_events,
)
from jobtally.operators.median import median_of_counts
from jobtally.operators.timeline import Timeline, along_timelines
from jobtally.sources.datasets import read_table
from jobtally.sources.scratch import materialize

JOURNEY = ("uid", "job_id")

# Break timestamp ties by event type: click, then conversion, then verdict. This relies on the
# event type names sorting alphabetically in that order.
JOURNEY_ORDER = ("event_time", "custom_track", "create_time")


def select_journey_events(
    events_df: DataFrame, event_types: tuple[str, ...], *columns: str
) -> DataFrame:
    """Select journey keys, sort keys and ``columns`` for non-anonymous events of the given types."""
    return events_df.filter(has_visitor() & is_event_type(*event_types)).select(
        *JOURNEY, *JOURNEY_ORDER, *columns
    )


def materialize_journey_events(
    tracking: DataFrame, event_types: tuple[str, ...], *columns: str
) -> DataFrame:
    """Like :func:`select_journey_events`, but keep anonymous events and materialize to scan once."""
    events_df = valid_events(tracking).filter(is_event_type(*event_types))
    return materialize(events_df.select(*JOURNEY, *JOURNEY_ORDER, *columns))


def _build_journeys(line: Timeline) -> DataFrame:
    event_ms = unix_millis("event_time")
    line = line.previous("earlier_click", when(is_event_type(CLICK), event_ms))
    line = line.following("verdict", when(is_event_type(QUALIFIED), event_ms))
    outcome = struct(
        event_ms.alias("at"), col("verdict").isNotNull().alias("qualified")
    )
    line = line.following("conversion", when(is_event_type(CONVERSION), outcome))
    return line.rows.filter(
        is_event_type(CLICK) & col("earlier_click").isNull()
    ).select(
        or_zero("campaign_id"),
        (col("conversion.at") - event_ms).alias("delay_ms"),
        "conversion.qualified",
    )


def compute_application_funnel(tracking: DataFrame) -> DataFrame:
    """Count started, converted and qualified journeys by first-click campaign."""
    events_df = select_journey_events(
        valid_events(tracking), (CLICK, CONVERSION, QUALIFIED), "campaign_id"
    )
    delay_counts_df = materialize(
        along_timelines(events_df, JOURNEY, JOURNEY_ORDER, _build_journeys)
        .groupBy("campaign_id", "delay_ms")
        .agg(
            count("*").alias("journeys"),
            count("delay_ms").alias("converted"),
            count_if("qualified").alias("qualified"),
        )
    )
    converted_df = delay_counts_df.filter(col("delay_ms").isNotNull())
    medians_df = median_of_counts(
        converted_df, ["campaign_id"], "delay_ms", "converted"
    )
    return (
        delay_counts_df.groupBy("campaign_id")
        .agg(*sum_columns("journeys", "converted", "qualified"))
        .join(medians_df, "campaign_id", "left")
        .withColumn("median_seconds", col("median") / 1000)
        .drop("median")
    )


def ordered_application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel drop-off from click to application to qualification."""
    return compute_application_funnel(read_table(spark, data_dir, "tracking"))
