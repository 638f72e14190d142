"""Hourly rollup: aggregation rules, equivalent implementations and physical plans."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql.functions import col

from jobtally.operators.events import valid_events
from jobtally.operators.messages import message_events
from jobtally.operators.rollup import (
    merge_partial_aggregates,
    hourly_rollup,
    stage_facts,
    with_company,
)
from jobtally.reports import hourly_metrics
from jobtally.sources.datasets import read_table
from tests.compare import assert_rows_equal, assert_tables_equal, get_physical_plan
from tests.rows import event, make_df, parse_utc

TEN = "2024-03-01 10:00:00"


def events(spark, *rows):
    return valid_events(make_df(spark, "tracking", list(rows)))


def test_click_with_null_bid_is_counted_and_lowers_average_bid(spark):
    events_df = events(spark, event(TEN, bid=3), event("2024-03-01 10:59:59.999"))
    assert_rows_equal(
        hourly_rollup(events_df).select("clicks", "spend_hour", "bid_set"),
        [(2, 3.0, 1.5)],
    )


def test_only_clicks_contribute_to_spend(spark):
    events_df = events(
        spark,
        *[
            event(TEN, event_type, bid=9)
            for event_type in ("conversion", "unqualified")
        ],
    )
    assert_rows_equal(
        hourly_rollup(events_df), [(1, "2024-03-01", 10, 0, 0, 0, 0, 1, 0, 1, 0.0, 0.0)]
    )


def test_null_and_zero_ids_are_grouped_together(spark):
    events_df = events(
        spark, event(TEN), event(TEN, publisher_id=0), event(TEN, publisher_id=5)
    )
    assert_rows_equal(
        hourly_rollup(events_df).select("publisher_id", "clicks"), [(0, 2), (5, 1)]
    )


def test_unknown_event_types_produce_no_rows_but_advance_updated_at(spark):
    events_df = events(
        spark, event(TEN), event("2024-03-01 12:00:00.5", "Click"), event(TEN, None)
    )
    batch = stage_facts(events_df, make_df(spark, "jobs", []))
    assert (batch.size, batch.updated_at) == (1, parse_utc("2024-03-01 12:00:00.5"))
    updated_at = datetime(2024, 3, 1, 12, 0, 0, 500_000)
    assert_rows_equal(
        batch.rows.select("hours", "clicks", "updated_at"), [(10, 1, updated_at)]
    )


def test_job_lookup_adds_company_id_and_preserves_campaign_id(spark):
    jobs = [
        {"id": 1, "company_id": " 007", "campaign_id": "9"},
        {"id": 2, "company_id": "n/a"},
    ]
    events_df = events(
        spark, *[event(TEN, job_id=job_id, campaign_id=4) for job_id in (1, 2, 3)]
    )
    facts_df = with_company(hourly_rollup(events_df), make_df(spark, "jobs", jobs))
    expected = [(1, 7, 4), (2, 0, 4), (3, 0, 4)]
    assert_rows_equal(facts_df.select("job_id", "company_id", "campaign_id"), expected)


def test_merged_partial_aggregates_match_full_rollup(spark, odd_dir):
    events_df = valid_events(read_table(spark, odd_dir, "tracking"))
    in_first_split = col("create_time") < "6"
    partials_df = hourly_rollup(events_df.filter(in_first_split)).union(
        hourly_rollup(events_df.filter(~in_first_split))
    )
    assert_tables_equal(merge_partial_aggregates(partials_df), hourly_rollup(events_df))


def test_joined_sql_views_match_single_pass_rollup(spark, odd_dir):
    combined_df = hourly_metrics.sql_metric_views(spark, odd_dir)
    metric_names = ("clicks", "conversions", "qualified", "unqualified")
    views = [spark.sql(f"SELECT * FROM hourly_{name}") for name in metric_names]
    assert_tables_equal(hourly_metrics.join_metrics(*views), combined_df)


def test_rollup_plan_has_one_pruned_filtered_scan_and_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(hourly_metrics.rollup_hourly(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("RLIKE")) == (
        1,
        1,
        1,
    )
    assert "GreaterThanOrEqual(ts,1998-01-01)" in plan
    assert not re.search(r"\b(uid|dl|ua|ed)#", plan)


def test_filters_on_decoded_fields_do_not_reparse_json(spark, odd_dir):
    plan = get_physical_plan(
        hourly_rollup(message_events(read_table(spark, odd_dir, "topic_messages")))
    )
    assert plan.count("from_json(StructField(ts") == 1
