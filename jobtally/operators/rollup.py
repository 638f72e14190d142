"""Roll up events into one row of measures per job, hour, publisher, campaign and group.

All four event types are counted in one aggregation, so events are scanned once and shuffled once,
as partial aggregates. A hot job's shuffle size therefore scales with its hours, not its events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    to_date,
    try_divide,
    unix_micros,
    when,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.functions.text import read_id
from jobtally.functions.times import from_micros, hour_start
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    KNOWN_EVENT_TYPES,
    QUALIFIED,
    UNQUALIFIED,
    is_event_type,
    price,
)
from jobtally.operators.skew import join_dimension
from jobtally.sources.scratch import materialize_with_metrics

PLACEMENT_COLUMNS = ("publisher_id", "campaign_id", "group_id")
GRAIN = ("job_id", "dates", "hours", *PLACEMENT_COLUMNS)

# Event columns required by the rollup.
ROLLUP_INPUT_COLUMNS = (
    "event_time",
    "job_id",
    "custom_track",
    "bid",
    *PLACEMENT_COLUMNS,
)

# The fact column that counts each event type.
COUNT_COLUMNS = {
    CLICK: "clicks",
    CONVERSION: "conversion",
    QUALIFIED: "qualified_application",
    UNQUALIFIED: "disqualified_application",
}
ADDITIVE_MEASURES = (*COUNT_COLUMNS.values(), "spend_hour")
MEASURES = (*ADDITIVE_MEASURES, "bid_set")

# The source label that the warehouse expects in every fact.
FACT_SOURCE = "Cassandra"


def mean_bid() -> Column:
    """Compute ``bid_set``. Averages are not additive, so it is derived from spend and clicks."""
    return or_zero(try_divide("spend_hour", "clicks")).alias("bid_set")


def aggregate_hourly_measures(
    events: DataFrame,
    weight: Column | int = 1,
    also_by: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate the measures and ``extra_aggs`` by grain and ``also_by``, treating null ids as 0.

    Each row represents ``weight`` events. Unknown event types produce a row but add to no measure.
    """
    counts = [
        F.sum(when(is_event_type(event_type), weight).otherwise(0)).alias(name)
        for event_type, name in COUNT_COLUMNS.items()
    ]
    spend = F.sum(when(is_event_type(CLICK), price() * weight).otherwise(0.0)).alias(
        "spend_hour"
    )
    hour = hour_start("event_time").alias("hour")
    return (
        events.groupBy("job_id", hour, *map(or_zero, PLACEMENT_COLUMNS), *also_by)
        .agg(
            *counts,
            spend,
            *[measure.alias(name) for name, measure in extra_aggs.items()],
        )
        .select(
            "job_id",
            to_date("hour").cast("string").alias("dates"),
            F.hour("hour").alias("hours"),
            *PLACEMENT_COLUMNS,
            *also_by,
            *ADDITIVE_MEASURES,
            mean_bid(),
            *extra_aggs,
        )
    )


def hourly_rollup(events: DataFrame) -> DataFrame:
    """Aggregate events of known types into one row per grain."""
    return aggregate_hourly_measures(events.filter(is_event_type(*KNOWN_EVENT_TYPES)))


def job_companies(jobs: DataFrame) -> DataFrame:
    """Return ``job_id`` and ``company_id`` for jobs with a parseable company id."""
    companies = jobs.select(
        col("id").alias("job_id"), read_id("company_id").alias("company_id")
    )
    return companies.filter(col("company_id").isNotNull())


def with_company(rollup: DataFrame, jobs: DataFrame, stored: bool = False) -> DataFrame:
    """Add the job's ``company_id``, defaulting to 0. Campaign and group still come from the events.

    The company lookup is broadcast if its measured size is small. Otherwise the rollup is shuffled,
    never the raw events, and hot jobs are salted. The rollup is first materialized to detect hot
    jobs, unless ``stored`` indicates that the caller has already done so.
    """
    non_grain_cols = [name for name in rollup.columns if name not in GRAIN]
    joined = join_dimension(
        rollup, job_companies(jobs), ["job_id"], "left", rollup if stored else None
    )
    return joined.select(*GRAIN, or_zero("company_id"), *non_grain_cols)


def as_facts(
    rollup: DataFrame,
    jobs: DataFrame,
    updated_at: datetime | None,
    stored: bool = False,
) -> DataFrame:
    """Convert a rollup to the fact table schema."""
    return with_company(rollup, jobs, stored).withColumns(
        {"sources": lit(FACT_SOURCE), "updated_at": lit(updated_at).cast("timestamp")}
    )


class FactBatch(NamedTuple):
    """Facts ready to be written, with their row count and ``updated_at`` timestamp."""

    rows: DataFrame
    size: int
    updated_at: datetime | None


def stage_facts(
    events: DataFrame,
    jobs: DataFrame,
    staging_dir: str | None = None,
    weight: Column | int = 1,
    also_sum: Sequence[str] = (),
) -> FactBatch:
    """Roll up ``events`` into facts stamped with the latest event time, including unknown types.

    A topic grows while it is read. If the timestamp and measures came from separate reads, events
    arriving in between would be double-counted or lost, so both come from one pass materialized in
    ``staging_dir``. Each row represents ``weight`` events. The ``also_sum`` columns are summed over
    events of known types.
    """
    extra_aggs = {
        name: F.sum(when(is_event_type(*KNOWN_EVENT_TYPES), col(name)))
        for name in also_sum
    }
    has_known_events = greatest(*COUNT_COLUMNS.values()) > 0
    rollup, metrics = materialize_with_metrics(
        aggregate_hourly_measures(
            events, weight, last_event=F.max("event_time"), **extra_aggs
        ),
        staging_dir,
        size=count_if(has_known_events),
        latest=F.max(unix_micros("last_event")),
    )
    max_event_time = from_micros(metrics["latest"])
    facts = as_facts(
        rollup.filter(has_known_events).drop("last_event"),
        jobs,
        max_event_time,
        stored=True,
    )
    return FactBatch(facts, metrics["size"], max_event_time)


def merge_partial_aggregates(
    partials: DataFrame, *extra_aggs: Column, group_cols: Sequence[str] = GRAIN
) -> DataFrame:
    """Merge partial aggregates into one row per ``group_cols``, adding any ``extra_aggs``."""
    return (
        partials.groupBy(*group_cols)
        .agg(*sum_columns(*ADDITIVE_MEASURES), *extra_aggs)
        .select("*", mean_bid())
    )
