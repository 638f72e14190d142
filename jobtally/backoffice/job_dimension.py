"""Denormalized job dimension: one typed row per job, with company, campaign and group names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtally.functions.text import read_amount, parse_flag, read_id
from jobtally.functions.times import loose_time
from jobtally.operators.skew import join_dimension
from jobtally.sources.datasets import read_tables
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import build_schema
from jobtally.sources.scratch import materialize, create_scratch_folder

JOB_DIMENSION = build_schema(
    """job_id bigint, title, active boolean, company_id bigint, company_name, campaign_id bigint,
    campaign_name, group_id bigint, group_name, budget double, starts_at timestamp,
    ends_at timestamp"""
)


def flatten_jobs(
    jobs: DataFrame, companies: DataFrame, campaigns: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return one row per job. Unparseable values and the names of missing parents are null."""
    parsed = jobs.select(
        col("id").alias("job_id"),
        "title",
        parse_flag("is_active").alias("active"),
        *[
            read_id(name).alias(name)
            for name in ("company_id", "campaign_id", "group_id")
        ],
        read_amount("budget").alias("budget"),
        loose_time("start_date").alias("starts_at"),
        loose_time("end_date").alias("ends_at"),
    )
    name_lookups = {
        "company": companies.select("id", "name"),
        "campaign": campaigns.select("id", "campaign_name"),
        "group": groups.select("id", "name"),
    }
    # The join keys are skewed: many jobs have no group, and one agency may own most of the rest.
    joined = materialized = materialize(parsed)
    for parent, lookup in name_lookups.items():
        key = f"{parent}_id"
        joined = join_dimension(
            joined, lookup.toDF(key, f"{parent}_name"), [key], "left", like=materialized
        )
    return joined.select(JOB_DIMENSION.names)


def rebuild_job_dimension(
    spark: SparkSession, data_dir: str, target_path: str
) -> FolderTable:
    """Overwrite the table at ``target_path`` with the job dimension built from ``data_dir``."""
    sources = read_tables(
        spark, data_dir, "jobs", "companies", "campaigns", "job_groups"
    )
    dimension = FolderTable(spark, target_path, JOB_DIMENSION)
    dimension.replace(flatten_jobs(*sources))
    return dimension


def job_dimension_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed job dimension with company, campaign and group names."""
    return rebuild_job_dimension(
        spark, data_dir, f"{create_scratch_folder(spark)}/jobs"
    ).read()
