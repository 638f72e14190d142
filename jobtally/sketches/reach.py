"""Approximate reach (distinct visitors) of campaigns and publishers, and audience overlap.

Visitor sketches are built map-side and merge without double counting, so totals, weekly reach
and pairwise overlap are all derived from the same few kilobytes per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    unix_date,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.operators.events import event_day, has_visitor, valid_clicks, valid_events
from jobtally.sources.datasets import read_table
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import build_schema
from jobtally.sources.scratch import materialize, create_scratch_folder

# The standard error is 0.8% with 2^14 HyperLogLog registers, and 1.1% with 2^13 theta entries.
HLL_BITS = 14
THETA_BITS = 13

DAILY_VISITORS_SCHEMA = build_schema(
    "publisher_id bigint, event_day date, events bigint, visitors binary"
)


def campaign_reach(tracking: DataFrame) -> DataFrame:
    """Return clicks and estimated reach per campaign and publisher; totals have a null publisher."""
    placement_keys = ["campaign_id", "publisher_id"]
    return (
        valid_clicks(tracking)
        .filter(has_visitor())
        .groupBy(*map(or_zero, placement_keys))
        .agg(
            count("*").alias("clicks"),
            hll_sketch_agg("uid", HLL_BITS).alias("visitors"),
        )
        .groupingSets([placement_keys, placement_keys[:1]], *placement_keys)
        .agg(
            *sum_columns("clicks"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("reach"),
        )
    )


def open_visitor_sketch_table(spark: SparkSession, path: str) -> FolderTable:
    """Open or create the daily sketch table at ``path``, partitioned by month."""
    month = trunc("event_day", "month")
    return FolderTable(spark, path, DAILY_VISITORS_SCHEMA, "month", month).create()


def write_daily_sketches(tracking: DataFrame, sketch_table: FolderTable) -> None:
    """Upsert one sketch per publisher and day; pass complete days, as sketches are overwritten."""
    daily_sketches = (
        valid_events(tracking)
        .filter(has_visitor())
        .groupBy(or_zero("publisher_id"), event_day())
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("uid", HLL_BITS).alias("visitors"),
        )
    )
    sketch_table.upsert(daily_sketches, ["publisher_id", "event_day"])


def rolling_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each publisher's daily, rolling seven-day and cumulative reach from sketches."""
    day_window = Window.partitionBy("publisher_id").orderBy(unix_date("event_day"))
    merged_sketch = hll_union_agg("visitors")
    return daily_sketches.select(
        "publisher_id",
        "event_day",
        "events",
        hll_sketch_estimate("visitors").alias("reach_1d"),
        hll_sketch_estimate(merged_sketch.over(day_window.rangeBetween(-6, 0))).alias(
            "reach_7d"
        ),
        hll_sketch_estimate(merged_sketch.over(day_window)).alias("reach_to_date"),
    )


def audience_overlap(tracking: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of publishers.

    Only the output pairs are generated, from one theta sketch per publisher. There is no
    visitor-level self-join, so the cost after the scan does not grow with traffic volume.
    """
    sketches = materialize(
        valid_clicks(tracking)
        .filter(has_visitor() & (col("publisher_id") != 0))
        .groupBy("publisher_id")
        .agg(theta_sketch_agg("uid", THETA_BITS).alias("audience"))
    )
    position = row_number().over(Window.orderBy("publisher_id"))
    indexed_sketches = sketches.select("publisher_id", position).join(
        sketches, "publisher_id"
    )
    sketches_b = indexed_sketches.toDF("publisher_b", "position_b", "b").filter(
        col("position_b") > 1
    )
    preceding_positions = explode(sequence(lit(1), col("position_b") - 1))
    union_size = theta_sketch_estimate(theta_union("a", "b", THETA_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        sketches_b.withColumn("position_a", preceding_positions)
        .join(indexed_sketches.toDF("publisher_a", "position_a", "a"), "position_a")
        .select(
            "publisher_a",
            "publisher_b",
            union_size.alias("combined"),
            least(intersection_size, union_size).alias("shared"),
        )
    )


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's distinct visitors, per publisher and overall."""
    return campaign_reach(read_table(spark, data_dir, "tracking"))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily visitor sketches per publisher, and estimate rolling reach from them alone."""
    sketch_table = open_visitor_sketch_table(
        spark, f"{create_scratch_folder(spark)}/visitors"
    )
    write_daily_sketches(read_table(spark, data_dir, "tracking"), sketch_table)
    return rolling_reach(sketch_table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitors shared by each pair of publishers, to avoid paying twice for them."""
    return audience_overlap(read_table(spark, data_dir, "tracking"))
