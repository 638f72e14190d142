"""Parse timestamps and dates, and truncate them to hours and weeks.

Spark's cast accepts far more formats than producers are allowed to send (a bare year, a time zone
name, padding), so the format is validated with a regex first and the cast only checks that the date
exists. Invalid values become null.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

# Starting watermark for publishing and loading when nothing has been processed yet.
INITIAL_WATERMARK = datetime(1998, 1, 1, tzinfo=timezone.utc)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def strict_time(text: Column | str) -> Column:
    """Parse the loader's format: ``yyyy-MM-dd HH:mm:ss`` with up to three fractional digits."""
    return _cast_if_matches(
        text, rf"{_DATE_PATTERN} {_TIME_PATTERN}(?:\.\d{{1,3}})?", "timestamp"
    )


def loose_time(text: Column | str) -> Column:
    """Parse like :func:`strict_time`, also allowing ``T``, ``Z`` and up to six fractional digits."""
    return _cast_if_matches(
        text, rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d{{1,6}})?Z?", "timestamp"
    )


def real_day(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` as a date."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def format_strict_time(timestamp: Column | str) -> Column:
    """Format a timestamp for :func:`strict_time`; microseconds are truncated, not rounded."""
    return date_format(timestamp, "yyyy-MM-dd HH:mm:ss.SSS")


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Floor ``timestamp`` to a UTC ``interval`` with epoch arithmetic, avoiding calendar lookups."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(
        seconds - pmod(seconds, lit(int(interval.total_seconds())))
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return period_start(timestamp, timedelta(hours=1))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def to_millis(duration: timedelta) -> int:
    """Convert ``duration`` to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime. Collecting a timestamp would use local time."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)
