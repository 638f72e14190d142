"""Event filters and measures shared by all reports.

An event is a raw tracking row or decoded message with a ``job_id`` and a valid ``event_time``.
Its type is ``custom_track``, matched exactly and case-sensitively: ``Click`` is not a click.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
)

from jobtally.functions.numbers import or_zero
from jobtally.functions.times import INITIAL_WATERMARK, strict_time
from jobtally.operators.once import with_computed_once

# Counted event types: an ad click, an application, and the two application outcomes.
CLICK = "click"
CONVERSION = "conversion"
QUALIFIED = "qualified"
UNQUALIFIED = "unqualified"
KNOWN_EVENT_TYPES = (CLICK, CONVERSION, QUALIFIED, UNQUALIFIED)

# Report column name for each event type's count.
METRIC_NAMES = {
    CLICK: "clicks",
    CONVERSION: "conversions",
    QUALIFIED: "qualified",
    UNQUALIFIED: "unqualified",
}

# Tracking events are ordered by time, with their unique key as the tiebreaker.
EVENT_ORDER = ("event_time", "create_time")


def is_event_type(*event_types: str) -> Column:
    """Return whether the event's type is one of ``event_types``."""
    return col("custom_track").isin(*event_types)


def has_visitor() -> Column:
    """Return whether the event came from a browser with a cookie rather than from a server."""
    return col("uid").isNotNull() & (col("uid") != "")


def is_event_after(watermark: datetime | Column) -> Column:
    """Return whether a row has a ``job_id`` and an ``event_time`` strictly after ``watermark``."""
    return col("job_id").isNotNull() & (col("event_time") > lit(watermark))


def event_day() -> Column:
    """Return the UTC date of the event."""
    return to_date("event_time").alias("event_day")


def price() -> Column:
    """Return the event's bid as a double, defaulting to 0 if it is missing."""
    return or_zero(col("bid").cast("double"))


def content_hash(tracking: DataFrame) -> Column:
    """Return a SHA-256 of all non-key columns, to identify duplicates such as retries."""
    return unhex(sha2(to_json(struct(*tracking.drop("create_time").columns)), 256))


def count_event_type(event_type: str) -> Column:
    """Count the events of ``event_type``."""
    return count_if(is_event_type(event_type))


def spend_where(condition: Column) -> Column:
    """Sum the price of events matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, price()).otherwise(0.0))


def click_spend() -> Column:
    """Sum the price of clicks. Other event types may have a bid but are not charged."""
    return spend_where(is_event_type(CLICK))


def valid_events(
    tracking: DataFrame,
    watermark: datetime = INITIAL_WATERMARK,
    read_time: Callable[[str], Column] = strict_time,
) -> DataFrame:
    """Add ``event_time`` and keep rows with a job and a ``ts`` strictly after ``watermark``."""
    # Valid timestamps start with the date, so this string filter lets the scan skip older files.
    recent = tracking.filter(
        col("ts") >= watermark.astimezone(timezone.utc).date().isoformat()
    )
    return with_computed_once(recent, event_time=read_time("ts")).filter(
        is_event_after(watermark)
    )


def valid_clicks(tracking: DataFrame) -> DataFrame:
    """Return the valid click events."""
    return valid_events(tracking).filter(is_event_type(CLICK))
