"""Estimate publisher-level effects: conversion lift and bid elasticity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from jobtally.functions.numbers import sum_columns
from jobtally.operators.facts import dated_facts
from jobtally.sources.datasets import read_table
from jobtally.sources.scratch import materialize, materialize_with_metrics
from jobtally.sources.sizes import SizedDataFrame, measure_size

# Minimum number of data points and log-bid variance required to fit a regression.
MIN_POINTS = 10
MIN_VARIANCE = 1e-9


def conversion_lift(facts: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each publisher's lift over the overall conversion rate, raw and adjusted for job mix.

    The rate of a (job, publisher) pair is modelled as the overall rate times a job factor times a
    publisher factor. The two sets of factors are fitted alternately, each smoothed towards 1 with
    a pseudo-count of one conversion.
    """
    pair_totals, metrics = materialize_with_metrics(
        dated_facts(facts)
        .groupBy("job_id", "publisher_id")
        .agg(*sum_columns("clicks", "conversions"))
        .filter((col("clicks") > 0) & (col("conversions") >= 0)),
        rate=F.sum("conversions") / F.sum("clicks"),
    )
    expected = lit(metrics["rate"] or 0.0) * col("clicks")
    publisher_totals = materialize(
        pair_totals.groupBy("publisher_id").agg(*sum_columns("clicks", "conversions"))
    )
    factors = publisher_totals.select("publisher_id", lit(1.0).alias("adjusted_lift"))
    # The factor table's size is the same in every iteration, and each job's window holds at most
    # one row per publisher.
    factors_size = measure_size(factors).size
    pairs_by_job = pair_totals.repartition("job_id")
    job_window = Window.partitionBy("job_id")
    for _ in range(iterations):
        job_factor = _smoothed_ratio(
            F.sum("conversions").over(job_window),
            F.sum(expected * col("adjusted_lift")).over(job_window),
        )
        lift = _smoothed_ratio(
            F.sum("conversions"), F.sum(expected * col("job_factor"))
        )
        factors = (
            pairs_by_job.join(
                SizedDataFrame(factors, factors_size).for_join(), "publisher_id"
            )
            .withColumn("job_factor", job_factor)
            .groupBy("publisher_id")
            .agg(lift.alias("adjusted_lift"))
        )
    return publisher_totals.join(factors, "publisher_id").select(
        *publisher_totals.columns,
        try_divide("conversions", expected).alias("raw_lift"),
        "adjusted_lift",
    )


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (1 + observed) / (1 + expected)


def fit_bid_response(facts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log clicks on log bid per publisher, over hourly job totals.

    The slope is the ``elasticity``: the percent change in clicks for a one percent bid increase.
    """
    hourly_totals = (
        dated_facts(facts)
        .groupBy("publisher_id", "job_id", "hour_start")
        .agg(*sum_columns("clicks", "spend"))
        .filter((col("clicks") > 0) & (col("spend") > 0))
    )
    x = log(col("spend") / col("clicks"))
    y = log("clicks")
    can_fit = (count("*") >= MIN_POINTS) & (var_pop(x) >= MIN_VARIANCE)
    slope = covar_pop(x, y) / var_pop(x)
    residual_variance = greatest(var_pop(y) - slope * covar_pop(x, y), lit(0.0))
    return hourly_totals.groupBy("publisher_id").agg(
        count("*").alias("points"),
        when(can_fit, slope).alias("elasticity"),
        when(can_fit, avg(y) - slope * avg(x)).alias("intercept"),
        when(can_fit, sqrt(residual_variance)).alias("rmse"),
    )


def publisher_lift_by_job_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's conversion lift, controlling for its job mix."""
    return conversion_lift(read_table(spark, data_dir, "hourly_facts"))


def bid_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bid elasticity of hourly clicks for each publisher."""
    return fit_bid_response(read_table(spark, data_dir, "hourly_facts"))
