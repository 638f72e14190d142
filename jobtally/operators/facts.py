"""Clean and normalize stored facts for aggregation.

The fact table is append-only: an hour may have several partial rows, old rows use nulls instead
of zeros, and a few have no valid date or hour. Reports aggregate from :func:`dated_facts`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.functions.times import real_day
from jobtally.operators.once import with_computed_once
from jobtally.operators.rollup import (
    ADDITIVE_MEASURES,
    PLACEMENT_COLUMNS,
    merge_partial_aggregates,
)
from jobtally.sources.schemas import FACT_SCHEMA

FACT_ID_COLUMNS = ("job_id", *PLACEMENT_COLUMNS, "company_id")


def _with_event_day(facts: DataFrame) -> DataFrame:
    return with_computed_once(facts, event_day=real_day("dates"))


def _has_valid_date_and_hour() -> Column:
    hours = col("hours")
    return col("event_day").isNotNull() & hours.isNotNull() & hours.between(0, 23)


def normalize_facts(facts: DataFrame) -> DataFrame:
    """Return all facts with report column names, replacing null ids and measures with 0.

    ``event_day`` is null if the date is invalid, and ``hour_start`` if the date or hour is invalid.
    """
    epoch_hour = unix_date("event_day").cast("bigint") * 24 + col("hours")
    return _with_event_day(facts).select(
        *map(or_zero, FACT_ID_COLUMNS),
        "event_day",
        when(_has_valid_date_and_hour(), timestamp_seconds(epoch_hour * 3600)).alias(
            "hour_start"
        ),
        or_zero(col("clicks")).cast("bigint").alias("clicks"),
        or_zero(col("conversion")).cast("bigint").alias("conversions"),
        or_zero(col("qualified_application")).cast("bigint").alias("qualified"),
        or_zero(col("disqualified_application")).cast("bigint").alias("disqualified"),
        or_zero(col("spend_hour")).alias("spend"),
        "updated_at",
    )


def dated_facts(facts: DataFrame) -> DataFrame:
    """Return the rows of :func:`normalize_facts` that have a valid date and hour."""
    return normalize_facts(facts.filter(col("hours").between(0, 23))).filter(
        isnotnull("event_day")
    )


def undated_facts(facts: DataFrame) -> DataFrame:
    """Return the facts that :func:`dated_facts` filters out, unchanged."""
    return _with_event_day(facts).filter(~_has_valid_date_and_hour()).drop("event_day")


def _clean_stored_facts(facts: DataFrame) -> DataFrame:
    return (
        _with_event_day(facts)
        .filter(_has_valid_date_and_hour())
        .fillna(0, [*FACT_ID_COLUMNS, *ADDITIVE_MEASURES])
    )


def control_totals(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row count, measure sums and max ``updated_at`` of dated facts to reconcile a load."""
    return (
        _clean_stored_facts(facts)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("fact_rows"),
            *sum_columns(*ADDITIVE_MEASURES),
            F.max("updated_at").alias("updated_at"),
        )
    )


def compact_facts(facts: DataFrame) -> DataFrame:
    """Compact dated facts to one row per grain, in the table schema plus ``merged_rows``.

    The id, company and source come from the latest row, which is the one with the highest id.
    Rows that have no id yet are treated as newer than any row that has one.
    """
    version = struct(col("id").isNull(), "id", "updated_at", "company_id", "sources")
    merged = merge_partial_aggregates(
        _clean_stored_facts(facts),
        F.max(version).alias("newest"),
        F.max("updated_at").alias("updated_at"),
        count("*").alias("merged_rows"),
    )
    latest_values = {
        name: col("newest")[name] for name in ("id", "company_id", "sources")
    }
    return merged.withColumns(latest_values).select(
        "id", *FACT_SCHEMA.names, "merged_rows"
    )
