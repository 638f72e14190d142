"""Forecast each publisher's daily clicks one week ahead.

A single publisher's daily series is too noisy to estimate trend or weekly seasonality, so both are
fitted on the whole network. A publisher's forecast is the network forecast scaled by its recent
share of clicks.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.operators.facts import dated_facts
from jobtally.sources.datasets import read_table
from jobtally.sources.scratch import materialize

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.85

_MIN_WEEKS_FOR_TREND = 4


def forecast_week(facts: DataFrame, first_day: date) -> DataFrame:
    """Forecast seven days from ``first_day`` per publisher, fitting only on the history before it."""
    offset = col("offset")
    daily = materialize(
        dated_facts(facts)
        .groupBy("publisher_id", datediff("event_day", lit(first_day)).alias("offset"))
        .agg(*sum_columns("clicks"))
    )
    history = daily.filter(offset < 0)
    network_daily = history.groupBy("offset").agg(*sum_columns("clicks"))

    # Compute each publisher's share over the days since it first appeared.
    weighted_clicks = F.sum(col("clicks") * F.pow(WEEKLY_DECAY, -offset / 7))
    network_cumulative = network_daily.select(
        "offset", weighted_clicks.over(Window.orderBy(offset.desc())).alias("all")
    )
    forecasts = (
        history.groupBy("publisher_id")
        .agg(weighted_clicks.alias("own"), F.min(offset).alias("offset"))
        .join(network_cumulative, "offset")
        .select(
            "publisher_id",
            or_zero(try_divide("own", "all")).alias("share"),
            posexplode(lit(_forecast_network_week(network_daily))).alias(
                "offset", "network"
            ),
        )
    )
    join_keys = ["publisher_id", "offset"]
    previous_week = daily.withColumn("offset", offset + 7).toDF(
        *join_keys, "last_week_clicks"
    )
    return (
        forecasts.join(daily.toDF(*join_keys, "actual_clicks"), join_keys, "left")
        .join(previous_week, join_keys, "left")
        .select(
            "publisher_id",
            date_add(lit(first_day), offset).alias("forecast_day"),
            or_zero("actual_clicks"),
            or_zero("last_week_clicks"),
            greatest(col("share") * col("network"), lit(0.0)).alias("forecast_clicks"),
        )
    )


def _compute_weekday_sums(network_daily: DataFrame) -> np.ndarray:
    """Return the week count and weighted least-squares sums, with one column per weekday.

    Weeks with no clicks are treated as missing data. In other weeks, a day with no clicks counts as 0.
    """
    offset = col("offset")
    week = col("week")
    clicks = col("clicks")
    active_days = network_daily.filter(clicks > 0)
    weekday_clicks = [
        or_zero(F.sum(when(pmod(offset, lit(7)) == n, clicks))) for n in range(7)
    ]
    terms = (1, week, week**2, clicks, clicks * week)
    weighted_terms = [F.pow(WEEKLY_DECAY, -week) * term for term in terms]
    totals = (
        active_days.groupBy(floor(offset / 7).alias("week"))
        .agg(array(weekday_clicks).alias("days"))
        .select("week", posexplode("days").alias("weekday", "clicks"))
        .filter(7 * week + col("weekday") >= active_days.agg(F.min(offset)).scalar())
        .groupBy("weekday")
        .agg(count("*"), *map(F.sum, weighted_terms))
    )
    weekday_sums = np.zeros((7, 1 + len(weighted_terms)))
    for weekday, *values in totals.collect():
        weekday_sums[weekday] = values
    return weekday_sums.T


def _forecast_network_week(network_daily: DataFrame) -> np.ndarray:
    """Forecast seven days of network clicks from a weighted linear trend and weekday seasonality."""
    week_counts, weight_sum, time_sum, time_squared_sum, clicks_sum, time_clicks_sum = (
        _compute_weekday_sums(network_daily)
    )
    if not clicks_sum.any():
        return np.zeros(7)
    overall_mean = np.full(7, clicks_sum.sum() / weight_sum.sum())
    weekday_means = np.divide(
        clicks_sum, weight_sum, out=overall_mean, where=weight_sum > 0
    )
    normal_matrix = (
        np.array([[weight_sum, time_sum], [time_sum, time_squared_sum]]) @ weekday_means
    )
    if (
        week_counts.min() < _MIN_WEEKS_FOR_TREND
        or np.linalg.matrix_rank(normal_matrix) < 2
    ):
        return weekday_means
    level, _ = np.linalg.solve(normal_matrix, [clicks_sum.sum(), time_clicks_sum.sum()])
    return weekday_means * max(level, 0.0)


def publisher_click_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 2, 26)
) -> DataFrame:
    """Forecast a week of daily clicks per publisher, alongside actual and previous-week clicks."""
    return forecast_week(read_table(spark, data_dir, "hourly_facts"), first_day)
