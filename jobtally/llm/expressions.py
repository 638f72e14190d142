"""Helpers for composing complex Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column | int | bool) -> Column:
    """Build a struct column from the named ``fields``."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])
