"""Application deduplication and applicant identity resolution across changing contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from jobtally.functions.text import email_key, phone_key, read_id
from jobtally.functions.times import loose_time
from jobtally.operators.components import connected_components
from jobtally.operators.skew import join_dimension
from jobtally.sources.datasets import read_table
from jobtally.sources.sizes import materialize_with_size


def get_latest_applications(applications: DataFrame) -> DataFrame:
    """Return the latest application and submission count per job and email address.

    An application without a valid job id or email cannot be matched and is kept as its own row.
    """
    parsed = applications.select(
        "id",
        read_id("job_id").alias("job_id"),
        email_key("email").alias("email"),
        loose_time("created_date").alias("created_at"),
    )
    has_null_key = col("job_id").isNull() | col("email").isNull()
    return (
        parsed.groupBy("job_id", "email", when(has_null_key, col("id")).alias("own_id"))
        .agg(
            F.max(struct("created_at", "id")).alias("latest"),
            count("*").alias("submissions"),
            F.min("created_at").alias("first_created_at"),
        )
        .select(
            col("latest.id").alias("application_id"),
            "job_id",
            "latest.created_at",
            "submissions",
            "first_created_at",
        )
    )


def people(applications: DataFrame) -> DataFrame:
    """Assign each application a person id using connected components over shared identifiers.

    Each application is linked only to the lowest application id with the same identifier, so the
    edge count stays linear, not quadratic, even for a switchboard number shared by millions.
    """
    identifiers = (
        applications.select(
            "id",
            email_key("email").alias("email"),
            phone_key("phone_number").alias("phone"),
            read_id("user_id").cast("string").alias("account"),
        )
        .unpivot("id", None, "sort", "detail")
        .filter(col("detail").isNotNull())
    )
    shared = (
        identifiers.groupBy("sort", "detail")
        .agg(F.min("id").alias("first_id"), count("*").alias("uses"))
        .filter(col("uses") > 1)
        .drop("uses")
    )
    matches = join_dimension(
        identifiers, materialize_with_size(shared), ["sort", "detail"], like=identifiers
    )
    edges = matches.select("id", "first_id")
    components = connected_components(
        applications.select("id").toDF("node"), edges.toDF("a", "b")
    )
    return components.select(
        col("node").alias("application_id"),
        col("component").alias("person_id"),
        col("size").alias("person_applications"),
    )


def dedup_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate applications, keeping the latest per applicant and job."""
    return get_latest_applications(read_table(spark, data_dir, "applications"))


def applicant_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applications by person using shared emails, phone numbers and accounts."""
    return people(read_table(spark, data_dir, "applications"))
