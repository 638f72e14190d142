"""Ordered window operations per key, including hot keys with too many rows for one task.

Regular keys use a plain window, so any number of operations share one shuffle and one sort.
Hot keys are range-partitioned into slices of roughly equal size. The window then runs per slice,
and one summary row per slice carries values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from jobtally.functions.numbers import or_zero
from jobtally.operators.skew import find_hot_keys, get_shuffle_partitions
from jobtally.sources.scratch import materialize

_SLICE_COLUMN = "timeline_slice"
_CARRY_COLUMN = "timeline_carried"
_SLICES_PER_SHUFFLE_PARTITION = 4


@dataclass(frozen=True)
class Timeline:
    """``rows`` partitioned by ``keys`` and sorted by ``order``. Each operation adds one column.

    Keys must not be null, and the order must have no ties within a key.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    def with_column(self, name: str, value: Column) -> Timeline:
        """Add a column computed from the current row only."""
        return replace(self, rows=self.rows.withColumn(name, value))

    def previous(self, name: str, value: Column) -> Timeline:
        """Add the last non-null ``value`` from the key's preceding rows."""
        return self._nearest(name, value, "lag", max_by)

    def following(self, name: str, value: Column) -> Timeline:
        """Add the first non-null ``value`` from the key's following rows."""
        return self._nearest(name, value, "lead", min_by)

    def running_total(self, name: str, value: Column) -> Timeline:
        """Add the cumulative sum of ``value`` per key, including the current row."""
        value = or_zero(value)
        cumulative_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, 0
        )
        local = self.with_column(name, F.sum(value).over(cumulative_window))
        if not self.sliced:
            return local
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_df = self._per_slice(
            F.sum(value), or_zero(F.sum(_CARRY_COLUMN).over(preceding_slices))
        )
        return local._carry_in(carry_df, name, col(name) + col(_CARRY_COLUMN))

    def _nearest(
        self,
        name: str,
        value: Column,
        offset_func: str,
        boundary_agg: Callable[[Column, Column], Column],
    ) -> Timeline:
        nearest = expr(f"{offset_func}(`{name}`) IGNORE NULLS").over(
            self._within_slice()
        )
        local = self.with_column(name, value).with_column(name, nearest)
        if not self.sliced:
            return local
        carry_df = self._per_slice(
            boundary_agg(value, when(value.isNotNull(), struct(*self.order))),
            expr(f"{offset_func}({_CARRY_COLUMN}) IGNORE NULLS").over(
                self._across_slices()
            ),
        )
        return local._carry_in(carry_df, name, coalesce(name, _CARRY_COLUMN))

    def _within_slice(self) -> WindowSpec:
        keys = [*self.keys, _SLICE_COLUMN] if self.sliced else self.keys
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)

    def _per_slice(self, agg_expr: Column, carry_expr: Column) -> DataFrame:
        summaries = self.rows.groupBy(*self.keys, _SLICE_COLUMN).agg(
            agg_expr.alias(_CARRY_COLUMN)
        )
        return materialize(summaries.withColumn(_CARRY_COLUMN, carry_expr))

    def _carry_in(
        self, carry_df: DataFrame, name: str, combine_expr: Column
    ) -> Timeline:
        joined = self.rows.join(carry_df, [*self.keys, _SLICE_COLUMN], "left")
        return replace(
            self, rows=joined.withColumn(name, combine_expr).drop(_CARRY_COLUMN)
        )


def along_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[Timeline], DataFrame],
    stored: bool = False,
) -> DataFrame:
    """Apply ``transform`` to the timeline of every key.

    It is called once for regular keys and once for any hot keys, so it may aggregate within a key
    but not across keys. ``rows`` is read more than once, so it is materialized first, unless
    ``stored`` indicates that the caller has already done so.
    """
    rows = rows if stored else materialize(rows)
    is_hot_key = find_hot_keys(rows, keys)
    if is_hot_key is None:
        return transform(Timeline(rows, keys, order_by))
    slice_count = _SLICES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(
        rows.sparkSession
    )
    # Materialize the slices so that every later read sees the same range boundaries.
    slices = materialize(
        rows.filter(is_hot_key)
        .repartitionByRange(slice_count, *keys, *order_by)
        .withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    regular_df = transform(Timeline(rows.filter(~is_hot_key), keys, order_by))
    return regular_df.unionByName(
        transform(Timeline(slices, keys, order_by, sliced=True)).drop(_SLICE_COLUMN)
    )


def with_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order_by``, with support for hot keys."""
    return along_timelines(
        rows, keys, order_by, lambda timeline: timeline.running_total(name, lit(1)).rows
    )
