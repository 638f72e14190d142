"""Dry runs that preview each step of the next publish and load without modifying any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from jobtally.functions.times import INITIAL_WATERMARK
from jobtally.operators.events import price
from jobtally.operators.messages import encode_events, message_events
from jobtally.operators.rollup import PLACEMENT_COLUMNS, job_companies, stage_facts
from jobtally.plans.publish import filter_publishable
from jobtally.plans.topic_care import DECODED_EVENT_SCHEMA, with_reject_reason
from jobtally.sources.datasets import read_table, read_tables
from jobtally.sources.fact_tables import get_watermark


def rows_to_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publishable tracking rows, projected to the payload fields."""
    events = filter_publishable(read_table(spark, data_dir, "tracking"))
    return events.select(
        "ts", "job_id", "custom_track", price().alias("bid"), *PLACEMENT_COLUMNS
    )


def messages_to_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and JSON payload of each message that the publisher would send."""
    return encode_events(filter_publishable(read_table(spark, data_dir, "tracking")))


def current_load_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark that the next load would start from."""
    watermark = coalesce(F.max("updated_at"), lit(INITIAL_WATERMARK))
    return read_table(spark, data_dir, "hourly_facts").agg(watermark.alias("mark"))


def events_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded events after the watermark, which the next load would process."""
    messages, facts = read_tables(spark, data_dir, "topic_messages", "hourly_facts")
    return message_events(messages, get_watermark(facts)).select(
        DECODED_EVENT_SCHEMA.names
    )


def events_behind_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events of any type or age at or before the watermark, which the next load skips."""
    messages, facts = read_tables(spark, data_dir, "topic_messages", "hourly_facts")
    late_events = with_reject_reason(messages, get_watermark(facts)).filter(
        col("reason") == "late"
    )
    return late_events.select(DECODED_EVENT_SCHEMA.names)


def companies_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job-to-company mapping that a load uses; unlisted jobs get company ID 0."""
    return job_companies(read_table(spark, data_dir, "jobs"))


def facts_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the next load would append, in the fact table's schema."""
    messages, facts, jobs = read_tables(
        spark, data_dir, "topic_messages", "hourly_facts", "jobs"
    )
    return stage_facts(message_events(messages, get_watermark(facts)), jobs).rows
