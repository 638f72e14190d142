"""Compute exact medians without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from jobtally.operators.timeline import Timeline, along_timelines


def median_of_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the ``median`` per key from a frequency table of distinct values.

    Each key's running total starts at the negative of its total count and increases by twice each
    value's count. The middle values are those at which it reaches, crosses or leaves zero.
    """
    increments = counts.select(*keys, value_col, (2 * col(count_col)).alias("step"))
    initial_offsets = counts.groupBy(*keys).agg((-F.sum(count_col)).alias("step"))

    def compute_median(timeline: Timeline) -> DataFrame:
        running_totals = timeline.running_total("tally", col("step")).rows
        zero_crossings = running_totals.filter(col("tally").between(0, col("step")))
        return zero_crossings.groupBy(*keys).agg(avg(value_col).alias("median"))

    deltas = increments.unionByName(initial_offsets, allowMissingColumns=True)
    return along_timelines(deltas, keys, [value_col], compute_median)
