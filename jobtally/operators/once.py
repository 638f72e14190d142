"""Prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` so that each is evaluated once per row, however often it is used later.

    With ``withColumn``, the optimizer inlines the expression into every filter on the new column,
    which parses the same text three or four times. A generator blocks predicate pushdown on its
    output, while filters on other columns are still pushed down to the scan.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))
