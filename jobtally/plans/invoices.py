"""Monthly invoices: each click is billed at its bid minus four non-overlapping deductions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    to_date,
    trunc,
    when,
)

from jobtally.functions.numbers import clamp, or_zero, sum_columns
from jobtally.functions.text import read_amount, read_id
from jobtally.functions.times import loose_time
from jobtally.operators.events import (
    EVENT_ORDER,
    content_hash,
    has_visitor,
    price,
    valid_clicks,
)
from jobtally.operators.skew import join_dimension
from jobtally.operators.spacing import filter_by_min_gap
from jobtally.operators.timeline import Timeline, along_timelines
from jobtally.sources.datasets import read_tables
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import build_schema
from jobtally.sources.scratch import materialize, create_scratch_folder

REPEAT_CLICK_WINDOW = timedelta(minutes=30)

_AMOUNTS_SCHEMA = build_schema(
    """gross double, repeated double, outside_dates double, over_bid double, over_budget double,
    billed double"""
)
_BILLING_KEY_SCHEMA = build_schema(
    "campaign_id bigint, month_start date, company_id bigint"
)
LEDGER_ENTRY_SCHEMA = build_schema("create_time", _BILLING_KEY_SCHEMA, _AMOUNTS_SCHEMA)
INVOICE_SCHEMA = build_schema(_BILLING_KEY_SCHEMA, "clicks bigint", _AMOUNTS_SCHEMA)

# The serial number breaks ties between otherwise identical rows.
_CLICK_ORDER = (*EVENT_ORDER, "serial")


def build_click_ledger(
    tracking: DataFrame, jobs: DataFrame, publishers: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return each click's ``gross`` bid, deductions in the order applied, and billed amount.

    Repeat clicks (``repeated``) and clicks outside the job's date range (``outside_dates``) are
    free. Other clicks are capped at the publisher's maximum bid and at the campaign budget
    remaining after earlier clicks. Missing, unparseable or non-positive limits are ignored.
    """
    clicks = materialize(
        valid_clicks(tracking).select(
            *EVENT_ORDER,
            monotonically_increasing_id().alias("serial"),
            "uid",
            when(~has_visitor(), content_hash(tracking)).alias("content"),
            "job_id",
            "publisher_id",
            or_zero("campaign_id"),
            greatest(price(), lit(0.0)).alias("gross"),
        )
    )
    dimensions = {
        "job_id": jobs.select(
            "id",
            loose_time("start_date").alias("starts"),
            loose_time("end_date").alias("ends"),
        ),
        "publisher_id": publishers.select("id", _parse_limit("max_bid")),
        "campaign_id": campaigns.select(
            "id",
            _parse_limit("budget_total"),
            read_id("company_id").alias("company_id"),
        ),
    }
    enriched = clicks.drop("uid", "content").join(
        _deduplicate_clicks(clicks), "serial", "left"
    )
    for join_key, dimension in dimensions.items():
        enriched = join_dimension(
            enriched,
            dimension.withColumnRenamed("id", join_key),
            [join_key],
            "left",
            like=clicks,
        )

    gross = col("gross")
    event_time = col("event_time")
    is_repeat = isnull("original")
    is_outside_dates = ~is_repeat & (
        (event_time < col("starts")) | (event_time > col("ends"))
    )
    uncapped_charge = when(is_repeat | is_outside_dates, 0.0).otherwise(gross)
    charges = enriched.select(
        *_CLICK_ORDER,
        "campaign_id",
        or_zero("company_id"),
        "budget_total",
        "gross",
        when(is_repeat, gross).otherwise(0.0).alias("repeated"),
        when(is_outside_dates, gross).otherwise(0.0).alias("outside_dates"),
        (uncapped_charge - least(uncapped_charge, "max_bid")).alias("over_bid"),
        least(uncapped_charge, "max_bid").alias("charge"),
    )
    return along_timelines(charges, ["campaign_id"], _CLICK_ORDER, _apply_budget_cap)


def _parse_limit(column: str) -> Column:
    return when(read_amount(column) > 0, read_amount(column)).alias(column)


def _deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Return the serial numbers of non-duplicate clicks, flagged as ``original``.

    Clicks with a visitor ID are deduplicated by the repeat-click window, which also covers
    retries. Anonymous clicks are deduplicated by content hash.
    """
    visitor_clicks = clicks.filter(has_visitor()).select("uid", "job_id", *_CLICK_ORDER)
    visitor_originals = filter_by_min_gap(
        visitor_clicks, ["uid", "job_id"], _CLICK_ORDER, REPEAT_CLICK_WINDOW
    )
    first_serial = F.min(struct(*_CLICK_ORDER))["serial"].alias("serial")
    anonymous_originals = (
        clicks.filter(~has_visitor()).groupBy("content").agg(first_serial)
    )
    serials = visitor_originals.select("serial").union(
        anonymous_originals.select("serial")
    )
    return serials.withColumn("original", lit(True))


def _apply_budget_cap(line: Timeline) -> DataFrame:
    charge = col("charge")
    # Sum as decimal to avoid floating-point drift in campaigns with many clicks.
    line = line.running_total("charged", charge.cast("decimal(24, 14)"))
    excess = or_zero(col("charged").cast("double") - col("budget_total"))
    over_budget = clamp(excess, 0.0, charge)
    month = trunc(to_date("event_time"), "month")
    billing_columns = {
        "over_budget": over_budget,
        "billed": charge - over_budget,
        "month_start": month,
    }
    return line.rows.withColumns(billing_columns).select(LEDGER_ENTRY_SCHEMA.names)


def write_invoices(entries: DataFrame, folder: str) -> FolderTable:
    """Write ``entries`` to ``folder/ledger`` and their monthly totals to ``folder/invoices``.

    Both tables are fully overwritten, so a rerun never double-bills.
    """
    ledger = FolderTable(entries.sparkSession, f"{folder}/ledger", LEDGER_ENTRY_SCHEMA)
    invoices = FolderTable(entries.sparkSession, f"{folder}/invoices", INVOICE_SCHEMA)
    ledger.replace(entries)
    per_month = ledger.read().groupBy(_BILLING_KEY_SCHEMA.names)
    invoices.replace(
        per_month.agg(count("*").alias("clicks"), *sum_columns(*_AMOUNTS_SCHEMA.names))
    )
    return invoices


def bill_dataset(spark: SparkSession, data_dir: str, folder: str) -> FolderTable:
    """Write the ledger and invoices for all clicks in a dataset, and return the invoice table."""
    tables = read_tables(spark, data_dir, "tracking", "jobs", "publishers", "campaigns")
    return write_invoices(build_click_ledger(*tables), folder)


def advertiser_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill each campaign monthly, after repeat-click, date range, bid and budget deductions."""
    return bill_dataset(spark, data_dir, create_scratch_folder(spark)).read()
