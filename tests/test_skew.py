"""Skew-aware operators match brute-force results on both the default and hot key code paths."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    repeat,
    spark_partition_id,
    timestamp_millis,
    when,
)

from jobtally.operators import skew
from jobtally.operators.components import connected_components
from jobtally.operators.median import median_of_counts
from jobtally.operators.rollup import GRAIN, with_company
from jobtally.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys, join_dimension
from jobtally.operators.spacing import filter_by_min_gap
from jobtally.operators.timeline import along_timelines
from jobtally.sources.datasets import read_table, stream_table
from jobtally.sources.sizes import (
    BROADCAST_SETTING,
    measure_size,
    repartition_small_input,
    materialize_with_size,
)
from tests.compare import assert_rows_equal, assert_tables_equal, get_physical_plan

KEYS = ["heavy"] * 20 + ["second"] * 4 + [f"light{n}" for n in range(36)]


def largest_task_share(df):
    row_counts = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(row_counts) / sum(row_counts)


@pytest.fixture
def unmerged_spark(spark):
    """Return a session with AQE coalescing disabled so shuffle partition sizes can be inspected."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "1000")
    session.conf.set(BROADCAST_SETTING, "4k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
    return session


def test_timeline_window_functions_match_brute_force(any_spark):
    rng = random.Random(1)
    data = [
        (rng.choice(KEYS), ts, rng.choice([None] * 12 + [-3, 1, 7]))
        for ts in range(400)
    ]

    def apply_windows(timeline):
        value = col("value")
        timeline = timeline.previous("before", value).following("after", value)
        return timeline.running_total("total", value).rows

    expected = []
    for key, ts, value in data:
        preceding = [v for k, t, v in data if k == key and t < ts and v is not None]
        following = [v for k, t, v in data if k == key and t > ts and v is not None]
        neighbors = preceding[-1] if preceding else None, (
            following[0] if following else None
        )
        expected.append((key, ts, value, *neighbors, sum(preceding) + (value or 0)))
    df = any_spark.createDataFrame(data, "key string, at int, value int")
    assert_rows_equal(along_timelines(df, ["key"], ["at"], apply_windows), expected)


def test_hot_key_timeline_is_split_across_partitions(unmerged_spark):
    df = unmerged_spark.range(40_000).withColumn("key", lit("only"))

    def apply_windows(timeline):
        return timeline.previous("before", col("id")).rows.withColumn(
            "task", spark_partition_id()
        )

    result_df = along_timelines(df, ["key"], ["id"], apply_windows)
    assert largest_task_share(result_df.filter("before = id - 1")) < 1 / 3


@pytest.mark.parametrize("gap_ms", [1, 40, 10_000])
def test_min_gap_filter_matches_sequential_scan(any_spark, gap_ms):
    rng = random.Random(gap_ms)
    data = [
        (rng.choice(KEYS), rng.randrange(0, 600, 10), row_id) for row_id in range(300)
    ]
    expected, last_kept_ts = [], {}
    for key, ts, row_id in sorted(data):
        if key not in last_kept_ts or ts - last_kept_ts[key] >= gap_ms:
            last_kept_ts[key] = ts
            expected.append((row_id,))
    df = any_spark.createDataFrame(data, "key string, ms bigint, number int")
    timestamped_df = df.withColumn("time", timestamp_millis("ms"))
    filtered_df = filter_by_min_gap(
        timestamped_df, ["key"], ["time", "number"], timedelta(milliseconds=gap_ms)
    )
    assert_rows_equal(filtered_df.select("number"), expected)


def test_medians_are_exact(any_spark):
    rng = random.Random(2)
    data = [(rng.choice(KEYS), rng.randrange(-20, 40)) for _ in range(300)]
    counts = [(*pair, count) for pair, count in Counter(data).items()]
    df = any_spark.createDataFrame(counts, "key string, value int, times bigint")
    expected = [
        (key, float(statistics.median(v for k, v in data if k == key)))
        for key in dict(data)
    ]
    assert_rows_equal(median_of_counts(df, ["key"], "value", "times"), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_dimension_join_matches_regular_join(any_spark, how):
    keys = [1] * 50 + [None] * 50 + [99] * 50 + list(range(30))
    df = any_spark.createDataFrame(list(enumerate(keys)), "id int, key bigint")
    dimension_df = any_spark.range(20).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    assert_tables_equal(
        join_dimension(df, dimension_df, ["key"], how),
        df.join(dimension_df, "key", how),
    )


def test_large_dimension_join_splits_hot_key_across_partitions(unmerged_spark):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = unmerged_spark.range(40_000).select(skewed_key)
    dimension_df = unmerged_spark.range(40_000).select(
        col("id").alias("key"), F.hex("id")
    )
    joined_df = join_dimension(df, dimension_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert largest_task_share(joined_df) < 1 / 4


def test_company_lookup_splits_hot_job_id_across_partitions(unmerged_spark):
    skewed_job_id = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    rollup_df = unmerged_spark.range(40_000).withColumns(
        dict.fromkeys(GRAIN, col("id"))
    )
    jobs_df = unmerged_spark.range(40_000).withColumn("company_id", lit("7"))
    facts_df = with_company(rollup_df.withColumn("job_id", skewed_job_id), jobs_df)
    matched_df = facts_df.withColumn("task", spark_partition_id()).filter(
        "company_id = 7"
    )
    assert largest_task_share(matched_df) < 1 / 4


def test_hot_key_must_exceed_absolute_and_relative_thresholds(unmerged_spark):
    skewed_key = when(col("id") < 100_000, -1).otherwise(col("id") % 100).alias("key")
    df = unmerged_spark.range(400_000).select(skewed_key)
    assert_rows_equal(df.filter(find_hot_keys(df, ["key"])).distinct(), [(-1,)])
    assert find_hot_keys(df.filter("key >= 0"), ["key"]) is None
    assert find_hot_keys(df.limit(300), ["key"]) is None


def test_in_memory_mode_flags_all_large_keys_despite_key_limit(
    unmerged_spark, monkeypatch
):
    monkeypatch.setattr(skew, "_MOST_LISTED_KEYS", 10)
    df = unmerged_spark.range(300_000).select((col("id") % 100).alias("key"))
    assert df.filter(~find_hot_keys(df, ["key"], in_memory=True)).isEmpty()


def test_connected_components_of_chain_star_and_isolated_nodes(any_spark):
    chain = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(30, leaf) for leaf in range(-5, 30)],
        (70, 70),
        (30, 1),
    ]
    nodes_df = any_spark.createDataFrame(
        [(n,) for n in [*chain, *range(-5, 31), 70, 71]], "node long"
    )
    components_df = connected_components(
        nodes_df, any_spark.createDataFrame(edges, "a long, b long")
    )
    expected = [*[(n, 100, 60) for n in chain], *[(n, -5, 36) for n in range(-5, 31)]]
    assert_rows_equal(components_df, [*expected, (70, 70, 1), (71, 71, 1)])


def test_broadcast_threshold_applies_to_uncompressed_size(spark):
    compressible_df = spark.range(50_000).select(repeat(lit("x"), 1000).alias("text"))
    materialized = materialize_with_size(compressible_df)
    assert not materialized.small and not measure_size(materialized.rows).small
    assert measure_size(materialized.rows.limit(100)).small


def test_repartition_preserves_data_and_distributes_identical_rows(
    spark, large_sample_dir
):
    messages_df = read_table(spark, large_sample_dir, "topic_messages")
    assert_tables_equal(repartition_small_input(messages_df), messages_df)
    constant_df = repartition_small_input(messages_df.select(lit("same")))
    max_share = largest_task_share(constant_df.withColumn("task", spark_partition_id()))
    assert max_share < 1 / 2 or spark.sparkContext.defaultParallelism <= 2


def test_only_small_inputs_are_repartitioned(spark, huge_spark, large_sample_dir):
    def get_repartition_plan(session):
        return get_physical_plan(
            repartition_small_input(
                read_table(session, large_sample_dir, "topic_messages")
            )
        )

    assert ("Exchange" in get_repartition_plan(spark)) == (
        spark.sparkContext.defaultParallelism > 2
    )
    assert "Exchange" not in get_repartition_plan(huge_spark)
    stream_df = stream_table(spark, large_sample_dir, "topic_messages")
    assert repartition_small_input(stream_df) is stream_df
