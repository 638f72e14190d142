"""Cluster jobs by click time of day and device, so each segment can share a bid schedule."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, floor, hour, lit

from jobtally.operators.events import valid_clicks
from jobtally.sources.datasets import read_table
from jobtally.sources.scratch import materialize_with_metrics

# Six-hour buckets of the UTC day, starting at midnight.
DAYPARTS = ("night", "morning", "afternoon", "evening")
SHARE_COLUMNS = (*(f"{daypart}_share" for daypart in DAYPARTS), "mobile_share")


def click_shares(tracking: DataFrame, min_clicks: int) -> DataFrame:
    """Compute daypart and mobile click shares for each job with at least ``min_clicks`` clicks."""
    daypart_index = floor(hour("event_time") / 6)
    conditions = [
        *(daypart_index == n for n in range(len(DAYPARTS))),
        col("md") == "true",
    ]
    clicks = count("*")
    shares = [
        (count_if(condition) / clicks).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions)
    ]
    job_shares = (
        valid_clicks(tracking).groupBy("job_id").agg(clicks.alias("clicks"), *shares)
    )
    return job_shares.filter(col("clicks") >= min_clicks)


def cluster_jobs_by_traffic(
    tracking: DataFrame, num_segments: int = 4, min_clicks: int = 20
) -> DataFrame:
    """Return each job's click shares and its zero-based k-means ``segment``."""
    features = array(*SHARE_COLUMNS)
    jobs, metrics = materialize_with_metrics(
        click_shares(tracking, min_clicks), varied=F.min(features) != F.max(features)
    )
    # Spark's k-means fails on fewer than two distinct points.
    if not metrics["varied"]:
        return jobs.withColumn("segment", lit(0))
    features_df = jobs.withColumn("features", array_to_vector(features))
    model = KMeans(k=num_segments, seed=1, predictionCol="segment", tol=1e-3).fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def job_traffic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs into four segments by click time of day and device."""
    return cluster_jobs_by_traffic(read_table(spark, data_dir, "tracking"))
