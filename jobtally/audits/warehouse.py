"""Warehouse audits: reconciliation with raw events, row validation and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.functions.text import read_id
from jobtally.functions.times import real_day
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    KNOWN_EVENT_TYPES,
    click_spend,
    count_event_type,
    event_day,
    is_event_type,
    valid_events,
)
from jobtally.operators.facts import dated_facts, normalize_facts
from jobtally.operators.rollup import MEASURES, PLACEMENT_COLUMNS
from jobtally.operators.skew import join_dimension
from jobtally.sources.datasets import read_table, read_tables
from jobtally.sources.scratch import materialize_with_metrics
from jobtally.sources.sizes import materialize_with_size

# Amounts that differ by less than half a cent are treated as equal.
SPEND_TOLERANCE = 0.005

# The table that each foreign key references, and the foreign keys to check in each table.
ID_TARGETS = {
    "job_id": "jobs",
    "campaign_id": "campaigns",
    "group_id": "job_groups",
    "publisher_id": "publishers",
    "company_id": "companies",
}
ID_COLUMNS = {
    "tracking": ("job_id", "campaign_id", "group_id", "publisher_id"),
    "hourly_facts": ("job_id", "campaign_id", "group_id", "publisher_id", "company_id"),
    "jobs": ("company_id", "campaign_id", "group_id"),
    "applications": ("job_id", "publisher_id"),
}


def reconcile(facts: DataFrame, tracking: DataFrame) -> DataFrame:
    """Compare raw and fact totals per day and job, for days present in both sources."""
    raw_totals = (
        valid_events(tracking)
        .filter(is_event_type(*KNOWN_EVENT_TYPES))
        .groupBy(event_day(), "job_id")
        .agg(
            count_event_type(CLICK).alias("raw_clicks"),
            count_event_type(CONVERSION).alias("raw_conversions"),
            click_spend().alias("raw_spend"),
        )
    )
    sides = ("raw", "fact")
    measures = ("clicks", "conversions", "spend")
    fact_totals = (
        dated_facts(facts)
        .groupBy("event_day", "job_id")
        .agg(*[F.sum(name).alias(f"fact_{name}") for name in measures])
    )
    day = unix_date("event_day")
    day_sets = [collect_set(when(isnotnull(f"{side}_clicks"), day)) for side in sides]
    totals, metrics = materialize_with_metrics(
        raw_totals.join(fact_totals, ["event_day", "job_id"], "full"),
        shared_days=array_intersect(*day_sets),
    )
    totals_match = (
        (col("raw_clicks") == col("fact_clicks"))
        & (col("raw_conversions") == col("fact_conversions"))
        & (F.abs(col("raw_spend") - col("fact_spend")) < SPEND_TOLERANCE)
    )
    outcome = (
        when(col("fact_clicks").isNull(), "raw_only")
        .when(col("raw_clicks").isNull(), "fact_only")
        .when(totals_match, "match")
        .otherwise("differs")
    )
    return totals.filter(day.isin(list(metrics["shared_days"]))).select(
        "event_day",
        "job_id",
        *[or_zero(f"{side}_{name}") for name in measures for side in sides],
        outcome.alias("outcome"),
    )


def find_rule_violations(facts: DataFrame) -> DataFrame:
    """Return one row per fact and violated data quality rule."""
    expected_spend = or_zero(col("bid_set") * col("clicks"))
    rules = {
        "bad_day": real_day("dates").isNull(),
        "bad_hour": col("hours").isNull() | ~col("hours").between(0, 23),
        "null_measure": greatest(*[col(name).isNull() for name in MEASURES]),
        "negative_measure": least(*MEASURES) < 0,
        "spend_mismatch": F.abs(or_zero(col("spend_hour")) - expected_spend)
        > SPEND_TOLERANCE,
    }
    violated_rules = array(
        *[when(condition, name) for name, condition in rules.items()]
    )
    violations = facts.select(
        "id", explode(violated_rules).alias("rule_name"), "job_id"
    )
    return violations.filter(col("rule_name").isNotNull()).unionByName(
        _find_duplicate_loads(facts)
    )


def _find_duplicate_loads(facts: DataFrame) -> DataFrame:
    """Find duplicate facts, using a struct of all columns but ``id`` as a null-safe join key."""
    keyed = facts.select("id", struct(*facts.drop("id").columns).alias("content"))
    duplicates = (
        keyed.groupBy("content")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    return (
        join_dimension(
            keyed, materialize_with_size(duplicates), ["content"], like=keyed
        )
        .filter(col("id") > col("first_id"))
        .select("id", lit("double_load").alias("rule_name"), "content.job_id")
    )


def summarize_loads(facts: DataFrame) -> DataFrame:
    """Summarize the rows written by each load, identified by its ``updated_at`` timestamp.

    Totals include ``undated_rows``. A valid load has no undated rows and no hour starting after
    its ``updated_at``, since the next load would reprocess that hour.
    """
    hour = col("hour_start")
    return (
        normalize_facts(facts)
        .groupBy("updated_at")
        .agg(
            count("*").alias("fact_rows"),
            F.min(hour).alias("first_hour"),
            F.max(hour).alias("last_hour"),
            *sum_columns("clicks", "conversions", "spend"),
            count_if(hour > col("updated_at")).alias("rows_after_stamp"),
            count_if(hour.isNull()).alias("undated_rows"),
        )
    )


def compute_fragmentation(facts: DataFrame) -> DataFrame:
    """Compare the stored row count with the count after compaction, per valid date.

    A row without a valid hour is never compacted, so it is included in both counts.
    """
    distinct_grains = count_distinct("job_id", "hour_start", *PLACEMENT_COLUMNS)
    return (
        normalize_facts(facts)
        .filter(isnotnull("event_day"))
        .groupBy("event_day")
        .agg(
            count("*").alias("fact_rows"),
            (distinct_grains + count_if(isnull("hour_start"))).alias("grains"),
        )
        .withColumn("rows_per_grain", col("fact_rows") / col("grains"))
    )


def find_orphan_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign keys in ``ID_COLUMNS`` missing from their target table, ignoring null and 0."""
    referenced_ids = reduce(
        DataFrame.unionByName,
        [_get_referenced_ids(tables[name], name) for name in ID_COLUMNS],
    )
    target_ids = [
        tables[target].select(
            lit(column).alias("column_name"), col("id").alias("missing_id")
        )
        for column, target in ID_TARGETS.items()
    ]
    return (
        referenced_ids.groupBy("table_name", "column_name", "missing_id")
        .agg(count("*").alias("row_count"))
        .join(
            reduce(DataFrame.unionByName, target_ids),
            ["column_name", "missing_id"],
            "left_anti",
        )
        .select("table_name", "column_name", "missing_id", "row_count")
    )


def _get_referenced_ids(df: DataFrame, table_name: str) -> DataFrame:
    dtypes = dict(df.dtypes)
    id_columns = [
        (read_id(name) if dtypes[name] == "string" else col(name)).alias(name)
        for name in ID_COLUMNS[table_name]
    ]
    return (
        df.select(lit(table_name).alias("table_name"), *id_columns)
        .unpivot("table_name", None, "column_name", "missing_id")
        .filter(col("missing_id") != 0)
    )


def reconcile_facts_with_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare warehouse totals with raw events to find missing or duplicate loads."""
    return reconcile(*read_tables(spark, data_dir, "hourly_facts", "tracking"))


def fact_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List facts that violate the table's data quality rules, including duplicate loads."""
    return find_rule_violations(read_table(spark, data_dir, "hourly_facts"))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List past loads with the hours and totals that each one wrote."""
    return summarize_loads(read_table(spark, data_dir, "hourly_facts"))


def fact_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days of the fact table would benefit from compaction."""
    return compute_fragmentation(read_table(spark, data_dir, "hourly_facts"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in events, facts and back-office rows with no matching dimension row."""
    table_names = {*ID_COLUMNS, *ID_TARGETS.values()}
    return find_orphan_ids(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
