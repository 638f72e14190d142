"""Keep the first row per key, then each row at least a minimum gap after the last kept row.

A window function resolves most rows: a row at least one gap after its predecessor is always kept
(an anchor), and rows less than one gap after an anchor are dropped. The remaining candidates depend
on every earlier selection, so a single task scans them greedily. Hot keys are first pruned across
the cluster by pointer jumping until few enough candidates remain. Pruning never removes a row that
would be kept, and only kept rows affect later selections, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    floor,
    lag,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_millis,
    when,
)

from jobtally.functions.times import to_millis
from jobtally.operators.skew import find_hot_keys, get_hot_key_threshold
from jobtally.operators.timeline import Timeline, along_timelines
from jobtally.sources.scratch import materialize, materialize_with_metrics


def filter_by_min_gap(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], gap: timedelta
) -> DataFrame:
    """Filter ``df`` so that consecutive rows of each key are at least ``gap`` apart.

    The first ``order_by`` column must be a timestamp with millisecond precision. ``df`` is read
    more than once, so materialize it first.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    packed = df.select(
        *keys,
        unix_millis(order_by[0]).alias("at"),
        struct(*order_by, *other_columns).alias("row"),
    )
    is_hot_key = find_hot_keys(packed, keys, in_memory=True)
    if is_hot_key is not None:
        pruned = _prune_hot_keys(packed.filter(is_hot_key), keys, to_millis(gap))
        packed = packed.filter(~is_hot_key).unionByName(pruned)
    anchors, candidates = _split_anchors_and_candidates(packed, keys, to_millis(gap))
    selected = anchors.unionByName(_select_greedily(candidates, keys, to_millis(gap)))
    return selected.select(*keys, "row.*").select(df.columns)


def _split_anchors_and_candidates(
    packed: DataFrame, keys: Sequence[str], gap_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Return the anchor rows and the candidates at least ``gap_ms`` after the preceding anchor."""
    window = Window.partitionBy(*keys).orderBy("at", "row")
    time_ms = col("at")
    last_anchor_ms = F.max(when(col("ends_pause"), time_ms))
    flagged = packed.withColumn(
        "ends_pause", coalesce(time_ms - lag(time_ms).over(window) >= gap_ms, lit(True))
    ).withColumn(
        "resumed", last_anchor_ms.over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    anchors = flagged.filter("ends_pause").select(*keys, "row")
    return anchors, flagged.filter(time_ms - col("resumed") >= gap_ms).select(
        packed.columns
    )


def _select_greedily(packed: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Compute each row's next eligible index, then follow those indices from the first row."""
    before_gap_end = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, gap_ms - 1)
    )
    items = col("items")

    def append_next_index(indices: Column, _: Column) -> Column:
        next_index = items[element_at(indices, -1)]["due"]
        return when(
            next_index < size(items), array_append(indices, next_index)
        ).otherwise(indices)

    indices = aggregate(
        array_repeat(lit(0), "most_jumps"), array(lit(0)), append_next_index
    )
    max_jumps = least(count("*") - 1, floor((F.max("at") - F.min("at")) / gap_ms))
    return (
        packed.withColumn("due", count("*").over(before_gap_end).cast("int"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("row", "due"))).alias("items"),
            max_jumps.cast("int").alias("most_jumps"),
        )
        .select(
            *keys, explode(transform(indices, lambda i: items[i]["row"])).alias("row")
        )
    )


def _prune_hot_keys(packed: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Reduce hot keys to the rows known to be kept, plus a bounded number of candidates.

    Each distinct timestamp points to the one that would be kept next. Every iteration doubles the
    pointer distance, so the iteration count is logarithmic in the time span divided by the gap.
    """
    node_keys = [*keys, "at"]
    timestamps = materialize(packed.groupBy(*node_keys).agg(F.min("row").alias("row")))
    nodes = _link_successors(timestamps, keys, gap_ms)
    while True:
        nodes, metrics = materialize_with_metrics(
            nodes, undecided=count_if(~col("kept"))
        )
        if metrics["undecided"] <= get_hot_key_threshold(packed.sparkSession):
            return timestamps.join(nodes, node_keys, "left_semi")
        nodes = _jump_pointers(nodes, keys)


def _link_successors(
    timestamps: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Set each timestamp's ``target`` to the first timestamp at least ``gap_ms`` later.

    The earliest timestamp of each key is flagged as ``kept``.
    """
    is_instant = col("is_instant")
    markers = timestamps.select(
        *keys, "at", explode(array(lit(False), lit(True))).alias("is_instant")
    ).withColumn("position", when(is_instant, col("at")).otherwise(col("at") + gap_ms))

    def add_successors(timeline: Timeline) -> DataFrame:
        timeline = timeline.following("target", when(is_instant, col("at")))
        timeline = timeline.previous("earlier", when(~is_instant, col("at")))
        is_first = col("earlier").isNull()
        return timeline.rows.filter(~is_instant).select(
            *keys, "at", "target", is_first.alias("kept")
        )

    return along_timelines(
        markers, keys, ["position", "is_instant"], add_successors, stored=True
    )


def _jump_pointers(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping iteration.

    Flag the targets of kept nodes as kept, drop unreferenced candidates, and advance each pointer
    to its target's target.
    """
    referenced = nodes.groupBy(*keys, col("target").alias("at")).agg(
        F.max("kept").alias("from_kept")
    )
    next_targets = nodes.select(
        *keys, col("at").alias("target"), col("target").alias("onward")
    )
    return (
        nodes.join(referenced, [*keys, "at"], "left")
        .filter(col("kept") | col("from_kept").isNotNull())
        .join(next_targets, [*keys, "target"], "left")
        .select(
            *keys,
            "at",
            col("onward").alias("target"),
            (col("kept") | col("from_kept")).alias("kept"),
        )
    )
