"""Compute exact statistics for every column of a table in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from jobtally.functions.numbers import or_zero


def unpivot_to_cells(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``group_col``, ``column_name`` and a string ``value``."""
    string_df = df.selectExpr(
        group_col, *[f"CAST(`{name}` AS string) AS `{name}`" for name in columns]
    )
    return string_df.unpivot(group_col, list(columns), "column_name", "value")


def profile_cells(cells: DataFrame, group_col: str) -> DataFrame:
    """Compute value counts and length statistics per ``group_col`` and ``column_name``.

    Equal values are pre-aggregated and then shuffled by value, so neither a constant column nor a
    unique one sends all its rows to a single task.
    """
    value, count = col("value"), col("count")
    return (
        cells.groupBy(group_col, "column_name", "value")
        .count()
        .groupBy(group_col, "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_values"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_values"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            or_zero(F.sum(length(value) * count)).alias("total_chars"),
        )
    )
