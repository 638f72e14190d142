"""Arithmetic helpers for nullable columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit


def or_zero(value: Column | str) -> Column:
    """Replace null with 0. A column passed by name keeps that name."""
    filled = coalesce(value, lit(0))
    return filled.alias(value) if isinstance(value, str) else filled


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to a range, ignoring null bounds. ``upper`` takes precedence on conflict."""
    return least(greatest(value, lit(lower)), lit(upper))
