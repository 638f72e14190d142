"""Item-based collaborative filtering for job recommendations.

Two jobs are similar if they co-occur within a few positions in visitors' click sequences. Each
visitor is recommended the jobs most similar to those they clicked, with the most popular remaining
jobs as a fallback. Clicks are not sampled and the similarity matrix is not truncated. A candidate
is pruned only if it cannot reach the visitor's top k.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    inline_outer,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.operators.events import has_visitor, valid_clicks
from jobtally.operators.skew import find_hot_keys, join_dimension
from jobtally.operators.timeline import Timeline, along_timelines, with_row_number
from jobtally.sources.datasets import read_table
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import build_schema
from jobtally.sources.scratch import materialize, create_scratch_folder
from jobtally.sources.sizes import SizedDataFrame, materialize_with_size

RECOMMENDATION_SCHEMA = build_schema("uid, place int, job_id bigint")

# Added to the similarity denominator to damp the noisy scores of jobs with few visitors.
_SHRINKAGE = 50

# A job's links are sorted by descending similarity and blocked, so a popular job spans many rows.
_LINKS_PER_BLOCK = 16

# Number of blocks one task can aggregate without running out of memory.
_BLOCKS_PER_TASK = 40_000


def recommend(
    tracking: DataFrame, cutoff: datetime, k: int = 5, max_distance: int = 3
) -> DataFrame:
    """Return the top ``k`` unclicked jobs for each visitor with a click before ``cutoff``.

    The model links jobs that are at most ``max_distance`` positions apart in a click sequence.
    """
    visits = materialize(
        valid_clicks(tracking)
        .filter(has_visitor() & (col("event_time") < lit(cutoff)))
        .groupBy("uid", "job_id")
        .agg(F.min("event_time").alias("first_click"))
    )
    scores = _score_candidates(
        visits, materialize_with_size(compute_job_similarities(visits, max_distance)), k
    )
    top_k = materialize(
        _top_k_by_similarity(scores, "uid", k).select(RECOMMENDATION_SCHEMA.names)
    )
    return top_k.unionByName(_fill_with_popular_jobs(visits, top_k, k))


def compute_job_similarities(visits: DataFrame, max_distance: int) -> DataFrame:
    """Compute the similarity (``likeness``) of each link from ``source`` to ``job_id``.

    ``visits`` must be materialized.
    """

    def find_cooccurrences(timeline: Timeline) -> DataFrame:
        lag_cols = [f"earlier_{n}" for n in range(max_distance)]
        for lag_col, input_col in zip(lag_cols, ["job_id", *lag_cols]):
            timeline = timeline.previous(lag_col, col(input_col))
        neighbor = explode(array_compact(array(lag_cols)))
        return timeline.rows.select("job_id", neighbor.alias("near"))

    def make_link(source: str, target: str) -> Column:
        return struct(col(source).alias("source"), col(target).alias("job_id"))

    links = materialize(
        along_timelines(
            visits, ["uid"], ["first_click", "job_id"], find_cooccurrences, stored=True
        )
        .select(inline(array(make_link("job_id", "near"), make_link("near", "job_id"))))
        .groupBy("source", "job_id")
        .agg(count("*").alias("likeness"))
    )
    totals = links.groupBy("source").agg(
        (F.sum("likeness") + _SHRINKAGE).alias("total")
    )
    with_totals = join_dimension(
        links, materialize_with_size(totals), ["source"], like=links
    )
    # Decimal sums do not depend on order, so ties between jobs break deterministically.
    similarity = (
        (col("likeness") / col("total")).cast("decimal(8, 7)").alias("likeness")
    )
    return with_totals.select("source", "job_id", similarity)


def _score_candidates(visits: DataFrame, links: SizedDataFrame, k: int) -> DataFrame:
    """Compute the exact score of every unclicked job that could be in a visitor's top ``k``.

    Follows the three phases of Cao and Wang, "Efficient top-k query calculation in distributed
    networks" (PODC 2004). The strongest links of a visitor's jobs give a lower bound (``bar``) on
    the k-th score. Links are then scanned until the unread ones combined cannot lift an unseen job
    to that threshold. For the remaining candidates, unread links are looked up individually.
    """
    with_sort_key = links.rows.withColumn("order", -col("likeness"))
    ranked = with_row_number(with_sort_key, "rank", ["source"], ["order", "job_id"])
    indexed_links = materialize_with_size(
        ranked.select(*links.rows.columns, _block_index(col("rank")))
    )
    blocks = materialize_with_size(
        indexed_links.rows.groupBy("source", "block")
        .agg(collect_list(struct("job_id", "likeness")).alias("similar"))
        .select("source", "block", "similar.job_id", "similar.likeness")
    )
    scan_plan = materialize(_build_scan_plan(visits, indexed_links.rows, blocks, k))

    pending_source = when(col("unread") > 0, struct("source", "last"))
    bounds = materialize_with_size(
        scan_plan.groupBy("uid").agg(
            (F.max("bar") - F.sum("unread")).cast("decimal(18, 7)").alias("needed"),
            collect_list(pending_source).alias("unfinished"),
        )
    )
    plan_with_bounds = join_dimension(
        scan_plan, bounds.select("uid", "needed"), ["uid"], like=visits
    )
    is_candidate = (F.sum("likeness") - F.sum("unread") >= F.max("needed")).alias(
        "contending"
    )
    partial_scores = _compute_partial_scores(
        plan_with_bounds, blocks, is_candidate
    ).filter("contending")
    candidates = materialize(
        join_dimension(partial_scores, bounds, ["uid"], like=visits).select(
            "uid", "job_id", "likeness", inline_outer("unfinished")
        )
    )
    similarities = indexed_links.select(
        "source", "job_id", "block", col("likeness").alias("share")
    )
    remaining_score = F.sum(when(col("block") > col("last"), col("share")))
    return (
        join_dimension(
            candidates, similarities, ["source", "job_id"], "left", like=candidates
        )
        .groupBy("uid", "job_id")
        .agg((F.max("likeness") + or_zero(remaining_score)).alias("likeness"))
    )


def _build_scan_plan(
    visits: DataFrame, links: DataFrame, blocks: SizedDataFrame, k: int
) -> DataFrame:
    """Determine which link blocks to scan for each ``uid`` and ``source``.

    Returns the score threshold (``bar``), the ``last`` block to scan and the highest ``unread``
    similarity. A visitor's hub is their highest-degree job, and is always scanned far enough to
    fill the top ``k``. If no other job has unread links, that is sufficient: a job found only in
    the hub's unread links is outranked by every unclicked job before it.
    """
    sources = visits.select("uid", col("job_id").alias("source"))
    link_stats = materialize_with_size(_summarize_links(links))
    with_degree = join_dimension(
        sources, link_stats.select("source", "degree"), ["source"], like=sources
    )
    hubs = with_degree.groupBy("uid").agg(
        F.max(struct("degree", "source"))["source"].alias("hub"),
        (count("*") + k).alias("enough"),
        count_if(col("degree") > _LINKS_PER_BLOCK).alias("busy"),
    )
    is_hub = col("source") == col("hub")
    last_block = (
        when(is_hub, _block_index(least("degree", "enough"))).otherwise(0).alias("last")
    )
    with_hub = join_dimension(
        with_degree, materialize_with_size(hubs), ["uid"], like=visits
    )
    initial_plan = materialize(with_hub.select("uid", "source", "busy", last_block))
    initial_top_k = _top_k_by_similarity(
        _compute_partial_scores(initial_plan, blocks), "uid", k
    )
    thresholds = initial_top_k.filter(col("place") == k).select(
        "uid", col("likeness").alias("bar")
    )
    with_threshold = join_dimension(
        initial_plan, materialize_with_size(thresholds), ["uid"], "left", like=visits
    )

    def should_scan(step: Column) -> Column:
        return (col("busy") > 1) & (step["best"] * col("busy") >= or_zero("bar"))

    remaining_steps = F.filter("steps", lambda step: step["block"] > col("last"))
    max_unread = (
        or_zero(array_max(remaining_steps["best"]))
        .cast("decimal(8, 7)")
        .alias("unread")
    )
    return (
        join_dimension(with_threshold, link_stats, ["source"], like=sources)
        .withColumn(
            "last", greatest("last", array_max(F.filter("steps", should_scan)["block"]))
        )
        .select("uid", "source", or_zero("bar"), "last", max_unread)
    )


def _summarize_links(links: DataFrame) -> DataFrame:
    """Return the ``degree`` and similarity ``steps`` of each ``source``.

    A step pairs a per-block maximum similarity (``best``) with the last ``block`` that has it.
    Similarities are counts divided by a shared total, so the number of steps grows at most with
    the square root of that total.
    """
    return (
        links.groupBy("source", "block")
        .agg(F.max("likeness").alias("best"), count("*").alias("degree"))
        .groupBy("source", "best")
        .agg(F.max("block").alias("block"), *sum_columns("degree"))
        .groupBy("source")
        .agg(
            collect_list(struct("best", "block")).alias("steps"), *sum_columns("degree")
        )
    )


def _compute_partial_scores(
    scan_plan: DataFrame, blocks: SizedDataFrame, *extra_aggs: Column
) -> DataFrame:
    """Sum ``likeness`` per ``uid`` and unclicked job, up to each source's ``last`` block.

    Whole blocks are partitioned by visitor. Only the blocks of hot visitors are split by job.
    """
    block_requests = scan_plan.withColumn("block", explode(sequence(lit(0), "last")))
    clicked_jobs = scan_plan.select(
        "uid", array("source").alias("job_id"), lit(1).alias("clicked")
    )
    visitor_blocks = join_dimension(
        block_requests, blocks, ["source", "block"], like=block_requests
    ).unionByName(
        clicked_jobs.withColumn("likeness", array()), allowMissingColumns=True
    )
    keys = ["uid"]
    links = arrays_zip("job_id", "likeness")
    if (is_hot_key := find_hot_keys(block_requests, keys)) is not None:
        split_links = when(is_hot_key, transform(links, lambda link: array(link)))
        visitor_blocks = (
            visitor_blocks.withColumn(
                "links", explode(split_links.otherwise(array(links)))
            )
            .withColumns({name: col("links")[name] for name in ("job_id", "likeness")})
            .withColumn("part", when(is_hot_key, col("job_id")[0]))
        )
        keys = ["uid", "part"]
    parallelism = scan_plan.sparkSession.sparkContext.defaultParallelism
    passthrough_cols = visitor_blocks.drop("job_id", "likeness").columns
    return (
        visitor_blocks.repartition(
            max(parallelism, block_requests.count() // _BLOCKS_PER_TASK), *keys
        )
        .select(*passthrough_cols, inline(links))
        .groupBy(*keys, "job_id")
        .agg(*sum_columns("likeness", "clicked"), *extra_aggs)
        .filter(isnull("clicked"))
    )


def _block_index(rank: Column) -> Column:
    return floor((rank - 1) / _LINKS_PER_BLOCK).alias("block")


def _top_k_by_similarity(df: DataFrame, partition_col: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest ``likeness`` per ``partition_col``.

    Spark applies the limit in each task before the shuffle, so hot keys do not cause skew here.
    """
    rank = row_number().over(
        Window.partitionBy(partition_col).orderBy(desc("likeness"), "job_id")
    )
    return df.withColumn("place", rank).filter(col("place") <= k)


def _fill_with_popular_jobs(
    visits: DataFrame, recommendations: DataFrame, k: int
) -> DataFrame:
    """Pad lists shorter than ``k`` with the most popular jobs not yet clicked or recommended."""
    popularity = visits.groupBy("job_id").agg(
        (-count("*")).alias("order"), lit(0).alias("all")
    )
    ranked = with_row_number(popularity, "rank", ["all"], ["order", "job_id"])
    job_ranks = materialize_with_size(ranked.select("job_id", "rank"))

    excluded_jobs = visits.unionByName(recommendations, allowMissingColumns=True)
    list_sizes = excluded_jobs.groupBy("uid").agg(count("place").alias("filled"))
    incomplete_lists = materialize_with_size(list_sizes.filter(col("filled") < k))
    fallback_exclusions = join_dimension(
        excluded_jobs.select("uid", "job_id"), incomplete_lists, ["uid"], like=visits
    )
    excluded_ranks = join_dimension(
        fallback_exclusions, job_ranks, ["job_id"], like=visits
    ).select("uid", "filled", "rank")
    free_ranks = _first_free_ranks(
        excluded_ranks.unionByName(incomplete_lists.rows.withColumn("rank", lit(0))), k
    )
    return join_dimension(free_ranks, job_ranks, ["rank"]).select(
        RECOMMENDATION_SCHEMA.names
    )


def _first_free_ranks(excluded_ranks: DataFrame, k: int) -> DataFrame:
    """Find each visitor's lowest available ranks in the gaps after their ``excluded_ranks``."""

    def fill_gaps(timeline: Timeline) -> DataFrame:
        rank = col("rank")
        timeline = timeline.running_total("passed", (rank > 0).cast("int")).following(
            "next_rank", rank
        )
        rank_offset = col("passed") - col("filled")
        first_position = rank - rank_offset + 1
        last_position = least(col("next_rank") - rank_offset - 1, lit(k))
        return (
            timeline.rows.filter(first_position <= last_position)
            .withColumn("place", explode(sequence(first_position, last_position)))
            .withColumn("rank", col("place") + rank_offset)
            .select("uid", col("place").cast("int"), "rank")
        )

    return along_timelines(excluded_ranks, ["uid"], ["rank"], fill_gaps)


def job_recommendations(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2024, 3, 18, tzinfo=timezone.utc),
) -> DataFrame:
    """Write and return five unclicked jobs per visitor, based on similar visitors' clicks."""
    table = FolderTable(
        spark, f"{create_scratch_folder(spark)}/recommendations", RECOMMENDATION_SCHEMA
    )
    table.replace(recommend(read_table(spark, data_dir, "tracking"), cut))
    return table.read()
