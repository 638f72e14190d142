"""Conversion propensity: the probability that a click leads to an application within 24 hours."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, try_divide, when

from jobtally.functions.numbers import or_zero
from jobtally.functions.text import folded, read_id
from jobtally.journeys.funnel import JOURNEY, JOURNEY_ORDER, select_journey_events
from jobtally.models.rate_model import (
    build_feature_tokens,
    train_rate_model,
    with_predicted_rate,
)
from jobtally.operators.events import CLICK, CONVERSION, is_event_type, valid_events
from jobtally.operators.skew import join_dimension
from jobtally.operators.timeline import Timeline, along_timelines
from jobtally.sources.datasets import read_tables
from jobtally.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

CONVERSION_WINDOW = timedelta(hours=24)

_CLICK_FEATURES = ("publisher_id", "md", "utm_medium")
_JOB_FEATURES = ("known_job", "occupation", "work_schedule")
_L2_PENALTY = 10.0
_SCORE_BINS = 10_000


class EvaluationMetrics(NamedTuple):
    """Ranking and calibration metrics. ``auc`` is None unless both classes are present."""

    clicks: int
    auc: float | None
    mean_score: float | None
    conversion_rate: float | None


def build_click_examples(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build one example per visitor click, with its features and a ``converted`` label (0 or 1)."""

    def label_clicks(timeline: Timeline) -> DataFrame:
        timeline = timeline.following(
            "applied_at", when(is_event_type(CONVERSION), col("event_time"))
        )
        within_window = col("applied_at") <= col("event_time") + lit(CONVERSION_WINDOW)
        return timeline.rows.filter(is_event_type(CLICK)).select(
            col("create_time").alias("click_key"),
            "event_time",
            "job_id",
            *_CLICK_FEATURES,
            or_zero(within_window.cast("int")).alias("converted"),
        )

    events = select_journey_events(
        valid_events(tracking), (CLICK, CONVERSION), *_CLICK_FEATURES
    )
    events = materialize(events)
    clicks = along_timelines(events, JOURNEY, JOURNEY_ORDER, label_clicks, stored=True)
    job_features = jobs.select(
        col("id").alias("job_id"),
        lit(True).alias("known_job"),
        read_id("minor_id").alias("occupation"),
        folded("work_schedule").alias("work_schedule"),
    )
    examples = join_dimension(clicks, job_features, ["job_id"], "left", like=events)
    return examples.withColumn("utm_medium", folded("utm_medium"))


def _with_tokens(examples: DataFrame, *passthrough_cols: str) -> DataFrame:
    features = {name: col(name) for name in (*_CLICK_FEATURES, *_JOB_FEATURES)}
    return examples.select(
        *passthrough_cols, build_feature_tokens(**features).alias("tokens")
    )


def train(examples: DataFrame, until: datetime, model_path: str) -> None:
    """Train on the data as of ``until``, excluding clicks whose conversion window is still open.

    Clicks are pre-aggregated by feature values, so the fit iterates over combinations, not clicks.
    """
    counts = (
        examples.filter(col("event_time") < lit(until - CONVERSION_WINDOW))
        .groupBy(*_CLICK_FEATURES, *_JOB_FEATURES)
        .agg(F.sum("converted").alias("successes"), count("*").alias("trials"))
    )
    train_rate_model(
        _with_tokens(counts, "successes", "trials"), model_path, _L2_PENALTY
    )


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each click's ``score`` from the saved model, alongside its label."""
    return with_predicted_rate(
        _with_tokens(examples, "click_key", "converted"), model_path, "score"
    )


def quality(scored: DataFrame) -> EvaluationMetrics:
    """Evaluate ranking and calibration; AUC is approximated from a fine-grained score histogram."""
    positives = col("hits")
    negatives = col("clicks") - col("hits")
    histogram = scored.groupBy(floor(col("score") * _SCORE_BINS).alias("step")).agg(
        count("*").alias("clicks"),
        F.sum("converted").cast("double").alias("hits"),
        F.sum("score").alias("score"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    totals = histogram.withColumn("outranked", negatives_below).agg(
        or_zero(F.sum("clicks")),
        try_divide(
            F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
        ),
        F.sum("score") / F.sum("clicks"),
        F.sum(positives) / F.sum("clicks"),
    )
    return EvaluationMetrics(*totals.first())


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2024, 3, 18, tzinfo=timezone.utc),
) -> DataFrame:
    """Train a conversion propensity model, and score the clicks at or after a cutoff time."""
    model_path = f"{create_scratch_folder(spark)}/model"
    examples = materialize(
        build_click_examples(*read_tables(spark, data_dir, "tracking", "jobs"))
    )
    train(examples, cut, model_path)
    scored = materialize(
        score(examples.filter(col("event_time") >= lit(cut)), model_path)
    )
    log.info("propensity from %s on: %s", cut, quality(scored))
    return scored
