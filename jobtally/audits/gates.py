"""Pre-run checks that a job has new data and that its required dimension keys exist."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from jobtally.errors import EmptyDimensionError
from jobtally.functions.numbers import or_zero
from jobtally.functions.text import read_id
from jobtally.functions.times import INITIAL_WATERMARK, loose_time
from jobtally.operators.events import is_event_after
from jobtally.operators.messages import decode_messages
from jobtally.operators.once import with_computed_once
from jobtally.sources.datasets import read_tables
from jobtally.sources.fact_tables import get_watermark

DIMENSIONS = ("job", "campaign", "group", "publisher")


def compute_freshness(
    tracking: DataFrame, messages: DataFrame, load_watermark: datetime
) -> DataFrame:
    """Return the latest source time and pending row count for the publish and load stages."""
    to_publish = with_computed_once(tracking, event_time=loose_time("ts"))
    return _compute_stage_freshness(
        "publish", to_publish, INITIAL_WATERMARK
    ).unionByName(
        _compute_stage_freshness("load", decode_messages(messages), load_watermark)
    )


def _compute_stage_freshness(
    stage: str, source: DataFrame, watermark: datetime
) -> DataFrame:
    pending_count = count_if(is_event_after(watermark))
    return source.agg(
        lit(stage).alias("stage"),
        lit(watermark).alias("mark"),
        F.max("event_time").alias("source_latest"),
        pending_count.alias("pending"),
        (pending_count > 0).alias("should_run"),
    )


def extract_dimension_keys(jobs: DataFrame, publishers: DataFrame) -> DataFrame:
    """Return one ``key`` per ``dimension`` and source row (``row_id``); invalid keys are null."""
    job_keys = jobs.select(
        col("id").alias("row_id"),
        col("id").alias("job"),
        read_id("campaign_id").alias("campaign"),
        read_id("group_id").alias("group"),
    )
    publisher_keys = publishers.select(
        col("id").alias("row_id"), col("id").alias("publisher")
    )
    return job_keys.unpivot("row_id", None, "dimension", "key").unionByName(
        publisher_keys.unpivot("row_id", None, "dimension", "key")
    )


def summarize_dimension_keys(jobs: DataFrame, publishers: DataFrame) -> DataFrame:
    """Count valid, dropped and distinct keys per dimension, including empty dimensions."""
    counts = (
        extract_dimension_keys(jobs, publishers)
        .groupBy("dimension")
        .agg(
            count("key").alias("usable"),
            count_if(col("key").isNull()).alias("dropped"),
            count_distinct("key").alias("distinct_keys"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )
    all_dimensions = jobs.sparkSession.tvf.explode(lit(list(DIMENSIONS))).toDF(
        "dimension"
    )
    min_valid_count = F.min(or_zero(col("usable"))).over(Window.partitionBy())
    return all_dimensions.join(counts, "dimension", "left").select(
        "dimension",
        *map(or_zero, ("usable", "dropped", "distinct_keys")),
        "min_key",
        "max_key",
        (min_valid_count > 0).alias("all_ready"),
    )


def require_dimensions(jobs: DataFrame, publishers: DataFrame) -> dict[str, int]:
    """Return valid key counts per dimension, or raise an error listing dimensions with none."""
    valid_counts = {
        row.dimension: row.usable
        for row in summarize_dimension_keys(jobs, publishers).collect()
    }
    empty_dimensions = [name for name in DIMENSIONS if not valid_counts[name]]
    if empty_dimensions:
        raise EmptyDimensionError(f"no usable key for: {', '.join(empty_dimensions)}")
    return {name: valid_counts[name] for name in DIMENSIONS}


def freshness_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the publish and load stages have new data, and how many rows are pending."""
    tracking, messages, facts = read_tables(
        spark, data_dir, "tracking", "topic_messages", "hourly_facts"
    )
    return compute_freshness(tracking, messages, get_watermark(facts))


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that valid job, campaign, group and publisher keys exist."""
    return summarize_dimension_keys(*read_tables(spark, data_dir, "jobs", "publishers"))
