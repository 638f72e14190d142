"""Delivery lag from event time to topic arrival, used to choose the allowed lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx, to_date, unix_micros

from jobtally.operators.messages import message_events
from jobtally.sources.datasets import read_table

PERCENTILES = (50, 95, 99)

# The relative rank error of an estimate is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5_000


def daily_lag(messages: DataFrame) -> DataFrame:
    """Compute lag percentiles and maximum in seconds per arrival day, including negative lags."""
    lag_seconds = (unix_micros("msg_time") - unix_micros("event_time")) / 1e6
    estimates = percentile_approx(
        lag_seconds, [p / 100 for p in PERCENTILES], RANK_ACCURACY
    )
    return (
        message_events(messages)
        .groupBy(to_date("msg_time").alias("arrival_day"))
        .agg(
            count("*").alias("messages"),
            *[estimates[i].alias(f"p{p}_lag") for i, p in enumerate(PERCENTILES)],
            F.max(lag_seconds).alias("max_lag"),
        )
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between an event and its arrival."""
    return daily_lag(read_table(spark, data_dir, "topic_messages"))
