"""Predict applications per click for cold-start jobs, using only the content of their ads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    concat_ws,
    least,
    lit,
    lower,
    regexp_replace,
    split,
)

from jobtally.functions.numbers import or_zero
from jobtally.functions.text import folded, read_id
from jobtally.functions.times import loose_time
from jobtally.models.rate_model import (
    build_feature_tokens,
    train_rate_model,
    with_predicted_rate,
)
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    count_event_type,
    is_event_type,
    valid_events,
)
from jobtally.sources.datasets import read_tables
from jobtally.sources.scratch import materialize, create_scratch_folder
from jobtally.sources.sizes import repartition_small_input

_L2_PENALTY = 100.0


def aggregate_job_metrics(tracking: DataFrame) -> DataFrame:
    """Count ``clicks`` and ``conversions`` per job."""
    return (
        valid_events(tracking)
        .filter(is_event_type(CLICK, CONVERSION))
        .groupBy("job_id")
        .agg(
            count_event_type(CLICK).alias("clicks"),
            count_event_type(CONVERSION).alias("conversions"),
        )
    )


def tokenize_job_ads(jobs: DataFrame) -> DataFrame:
    """Build tokens from each job's occupation, schedule, and distinct title and description words."""
    text = concat_ws(" ", "title", regexp_replace("description", "<[^<>]*>", " "))
    words = array_remove(array_distinct(split(lower(text), r"\P{L}+")), "")
    categorical_tokens = build_feature_tokens(
        occupation=read_id("minor_id"), schedule=folded("work_schedule")
    )
    tokens = concat(categorical_tokens, words).alias("tokens")
    return repartition_small_input(jobs).select(col("id").alias("job_id"), tokens)


def train(
    jobs: DataFrame, job_metrics: DataFrame, model_path: str, saturation: float = 100
) -> None:
    """Train a conversion rate model on the ads in ``jobs`` and their ``job_metrics``, and save it.

    A job's rate is computed from all its clicks. Jobs with identical ads still convert differently,
    so each job's sample weight levels off towards ``saturation`` clicks.
    """
    clicks = col("clicks")
    trials = clicks * saturation / (clicks + saturation)
    rate = least(col("conversions") / clicks, lit(1.0))
    examples = (
        tokenize_job_ads(jobs)
        .join(job_metrics.filter(clicks > 0), "job_id")
        .select("tokens", (rate * trials).alias("successes"), trials.alias("trials"))
    )
    train_rate_model(examples, model_path, _L2_PENALTY)


def predict_conversion_rates(jobs: DataFrame, model_path: str) -> DataFrame:
    """Return each job's ``predicted_rate`` from the saved model."""
    return with_predicted_rate(tokenize_job_ads(jobs), model_path, "predicted_rate")


def new_job_conversion_estimate(
    spark: SparkSession,
    data_dir: str,
    new_since: datetime = datetime(2024, 2, 19, tzinfo=timezone.utc),
) -> DataFrame:
    """Predict applications per click for newly started jobs, alongside their actual results."""
    jobs, tracking = read_tables(spark, data_dir, "jobs", "tracking")
    model_path = f"{create_scratch_folder(spark)}/model"
    job_metrics = materialize(aggregate_job_metrics(tracking))
    is_new = (loose_time("start_date") >= lit(new_since)).eqNullSafe(True)
    train(jobs.filter(~is_new), job_metrics, model_path)
    return (
        predict_conversion_rates(jobs.filter(is_new), model_path)
        .join(job_metrics, "job_id", "left")
        .select("job_id", or_zero("clicks"), or_zero("conversions"), "predicted_rate")
    )
