"""Score bot and click-farm traffic to support billing disputes.

There is no labelled training data, and a dispute needs evidence that a publisher can verify. A
visitor's score therefore combines three interpretable signals, each from 0 to 1:

* ``timing``: the share of their clicks in bursts, i.e. minutes with too many clicks for a human;
* ``devices``: one cookie on many devices, or clicks with no user agent;
* ``no_applications``: how improbably low their application count is, given their click count.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    floor,
    greatest,
    lit,
    log,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from jobtally.functions.numbers import clamp, or_zero, sum_columns
from jobtally.functions.text import null_if_empty
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    click_spend,
    count_event_type,
    has_visitor,
    is_event_type,
    valid_events,
)
from jobtally.operators.skew import join_dimension
from jobtally.sources.datasets import read_table
from jobtally.sources.scratch import materialize, materialize_with_metrics
from jobtally.sources.sizes import SizedDataFrame, materialize_with_size

BURST_CLICKS_PER_MINUTE = 6
MAX_EXPECTED_DEVICES = 2

# Maximum score each signal can produce alone. Only timing can flag a visitor by itself.
SIGNAL_WEIGHTS = {"timing": 0.9, "devices": 0.5, "no_applications": 0.5}

# Minimum score to flag a visitor, and minimum share of flagged clicks to flag a publisher.
VISITOR_THRESHOLD = 0.7
PUBLISHER_THRESHOLD = 0.1


def traffic_scores(tracking: DataFrame) -> DataFrame:
    """Return one row per visitor and per publisher with clicks, with scores and disputed spend.

    A publisher's signals are the click-weighted averages of its visitors' signals, and its score is
    the share of its visitors' clicks that came from flagged visitors. Clicks without a visitor id
    cannot be scored, and are counted separately in the publisher's ``unjudged_clicks``.
    """
    device = when(null_if_empty("ua").isNotNull(), xxhash64("ua", "sr")).alias("device")
    events = materialize(
        valid_events(tracking)
        .filter(is_event_type(CLICK, CONVERSION))
        .select(
            "uid", or_zero("publisher_id"), device, "custom_track", "event_time", "bid"
        )
    )
    visitor_events = events.filter(has_visitor())
    activity, metrics = materialize_with_metrics(
        visitor_events.groupBy("uid", "publisher_id", "device").agg(
            count_event_type(CLICK).alias("clicks"),
            count_event_type(CONVERSION).alias("conversions"),
            click_spend().alias("spend"),
        ),
        rate=or_zero(try_divide(F.sum("conversions"), F.sum("clicks"))),
    )
    visitor_scores = materialize_with_size(
        _score_visitors(activity, _count_burst_clicks(visitor_events), metrics["rate"])
    )
    anonymous_clicks = events.filter(is_event_type(CLICK) & ~has_visitor()).groupBy(
        "publisher_id"
    )
    publisher_results = (
        _score_publishers(activity, visitor_scores)
        .join(
            anonymous_clicks.agg(count("*").alias("unjudged_clicks")),
            "publisher_id",
            "full",
        )
        .fillna(0)
        .fillna(False)
    )
    visitor_results = visitor_scores.rows.withColumn("unjudged_clicks", lit(0))
    return _label_entity_scores(visitor_results, "visitor", "uid").unionByName(
        _label_entity_scores(publisher_results, "publisher", "publisher_id")
    )


def _count_burst_clicks(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_event_type(CLICK))
        .groupBy("uid", floor(unix_seconds("event_time") / 60))
        .count()
        .filter(col("count") >= BURST_CLICKS_PER_MINUTE)
        .groupBy("uid")
        .agg(F.sum("count").alias("hurried"))
    )


def _score_visitors(
    activity: DataFrame, burst_clicks: DataFrame, baseline_rate: float
) -> DataFrame:
    clicks = col("clicks")
    extra_devices = greatest(col("device_count") - MAX_EXPECTED_DEVICES, lit(0))
    signals = {
        "timing": or_zero(col("hurried")) / clicks,
        "devices": greatest(1 - F.pow(0.5, extra_devices), col("unnamed") / clicks),
        "no_applications": _poisson_shortfall_score(
            col("conversions"), baseline_rate * clicks
        ),
    }
    valid_probability = prod(
        1 - weight * col(signal) for signal, weight in SIGNAL_WEIGHTS.items()
    )
    return (
        activity.groupBy("uid")
        .agg(
            *sum_columns("clicks", "conversions", "spend"),
            count_distinct("device").alias("device_count"),
            F.sum(when(col("device").isNull(), clicks).otherwise(0)).alias("unnamed"),
        )
        .filter(clicks > 0)
        .join(burst_clicks, "uid", "left")
        .withColumns(signals)
        .withColumn("score", 1 - valid_probability)
        .withColumn("flagged", col("score") >= VISITOR_THRESHOLD)
        .withColumn("disputed_spend", when(col("flagged"), col("spend")).otherwise(0.0))
    )


def _poisson_shortfall_score(observed: Column, expected: Column) -> Column:
    """Return one minus the Chernoff bound on the Poisson lower-tail probability of ``observed``."""
    divergence = (
        expected - observed + or_zero(observed * log(try_divide(observed, expected)))
    )
    return when(observed < expected, clamp(1 - exp(-divergence), 0, 1)).otherwise(0.0)


def _score_publishers(activity: DataFrame, visitor_scores: SizedDataFrame) -> DataFrame:
    def click_weighted_avg(value: Column) -> Column:
        return F.sum(value * col("clicks")) / F.sum("clicks")

    flagged = col("flagged").cast("int")
    visitor_signals = visitor_scores.select("uid", "flagged", *SIGNAL_WEIGHTS)
    return (
        join_dimension(
            activity.filter(col("clicks") > 0), visitor_signals, ["uid"], like=activity
        )
        .groupBy("publisher_id")
        .agg(
            *sum_columns("clicks", "conversions", "spend"),
            *[
                click_weighted_avg(col(signal)).alias(signal)
                for signal in SIGNAL_WEIGHTS
            ],
            click_weighted_avg(flagged).alias("score"),
            F.sum(flagged * col("spend")).alias("disputed_spend"),
        )
        .withColumn("flagged", col("score") >= PUBLISHER_THRESHOLD)
    )


def _label_entity_scores(scores: DataFrame, entity: str, id_col: str) -> DataFrame:
    return scores.select(
        lit(entity).alias("entity"),
        col(id_col).cast("string").alias("entity_id"),
        "clicks",
        "conversions",
        "spend",
        *SIGNAL_WEIGHTS,
        "score",
        "flagged",
        "disputed_spend",
        "unjudged_clicks",
    )


def invalid_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score visitors and publishers for bot-like behaviour, and compute the spend to dispute."""
    return traffic_scores(read_table(spark, data_dir, "tracking"))
