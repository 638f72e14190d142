"""Explode the back office's JSON and delimited list columns into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    posexplode,
    schema_of_variant,
    size,
    split,
    trim,
    try_variant_get,
    when,
)

from jobtally.functions.numbers import or_zero
from jobtally.functions.strict_json import parse_array_elements
from jobtally.functions.text import null_if_empty, read_id
from jobtally.sources.datasets import read_table, read_tables

LIST_SEPARATOR = "&&"


def explode_sharing_entries(publishers: DataFrame) -> DataFrame:
    """Explode each publisher's JSON array of companies; malformed arrays produce no rows."""
    company_id = try_variant_get("entry", "$.id", "variant")
    return publishers.select(
        "id",
        posexplode(parse_array_elements(col("data_sharing"))).alias(
            "position", "entry"
        ),
    ).select(
        col("id").alias("publisher_id"),
        (col("position") + 1).alias("entry_no"),
        when(
            schema_of_variant(company_id) == "BIGINT", company_id.try_cast("bigint")
        ).alias("company_id"),
        try_variant_get("entry", "$.companyName", "string").alias("listed_name"),
    )


def compute_shared_traffic(
    publishers: DataFrame, companies: DataFrame, facts: DataFrame
) -> DataFrame:
    """Enrich each data-sharing entry with its canonical company name, clicks and spend."""
    join_keys = ["publisher_id", "company_id"]
    company_names = companies.select("id", "name").toDF("company_id", "company_name")
    traffic = facts.groupBy(*join_keys).agg(
        F.sum("clicks").alias("clicks"), F.sum("spend_hour").alias("spend")
    )
    entries = explode_sharing_entries(publishers)
    return (
        entries.join(company_names, "company_id", "left")
        .join(traffic, join_keys, "left")
        .select(*entries.columns, "company_name", or_zero("clicks"), or_zero("spend"))
    )


def explode_participants(threads: DataFrame) -> DataFrame:
    """Zip each chat's user id and email lists and explode them into one row per position."""

    def split_list(column: str) -> Column:
        return coalesce(split(null_if_empty(column), LIST_SEPARATOR), array())

    users = split_list("name")
    emails = split_list("description")
    zipped = threads.select(
        "id",
        (size(users) == size(emails)).alias("lists_agree"),
        arrays_zip(users.alias("user"), emails.alias("email")).alias("entries"),
    )
    exploded = zipped.select("*", posexplode("entries").alias("position", "entry"))
    return exploded.select(
        col("id").alias("thread_id"),
        (col("position") + 1).alias("entry_no"),
        read_id("entry.user").alias("user_id"),
        null_if_empty(trim("entry.email")).alias("email"),
        "lists_agree",
    )


def publisher_data_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that each publisher shares data with, and the associated traffic."""
    return compute_shared_traffic(
        *read_tables(spark, data_dir, "publishers", "companies", "hourly_facts")
    )


def chat_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each chat's two delimited lists into one row per participant."""
    return explode_participants(read_table(spark, data_dir, "chat_threads"))
