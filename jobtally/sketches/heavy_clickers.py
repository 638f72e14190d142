"""Heavy-hitter detection: find visitors with a large click share without counting every visitor."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

from jobtally.operators.events import has_visitor, valid_clicks
from jobtally.sources.datasets import read_table

_MERGE_GROUPS = 32


def find_heavy_clickers(tracking: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every visitor with at least ``min_share`` of all clicks, and none below half of that.

    Each task builds a frequent-items sketch with ten counters per possible result. The sketch never
    undercounts, and overcounts by at most 0.35 times ``min_share`` of the clicks. Sketches are
    merged in two stages so that no single task receives all of them.
    """
    max_items_tracked = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        valid_clicks(tracking)
        .filter(has_visitor())
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(uid, {max_items_tracked})").alias("summary"),
            count("*").alias("clicks"),
        )
        # Group by a constant so empty input yields no row; Spark cannot combine zero sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias(
                "summary"
            ),
            F.sum("clicks").alias("total_clicks"),
        )
        .select(
            "total_clicks", inline(expr(f"approx_top_k_estimate(summary, {top_k})"))
        )
        .filter(col("count") / col("total_clicks") >= min_share)
        .select(col("item").alias("uid"), col("count").alias("clicks"), "total_clicks")
    )


def approx_heavy_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors with a significant share of paid clicks, as candidates for blocking."""
    return find_heavy_clickers(read_table(spark, data_dir, "tracking"))
